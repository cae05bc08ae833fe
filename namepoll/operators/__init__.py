"""DataFrame transformations that are independent of input and output paths.

Operators materialize reused intermediate results in the shared directory, so calling one may
trigger Spark jobs eagerly.
"""
