"""Per-file schema validation for Parquet tables, using only the file footers.

Spark reads a column that is missing from one file as nulls, and schema merging also hides the gap.
The affected rows would then be silently filtered out, so every file must be validated.
"""

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from namepoll.sources.schemas import validate_schema, drop_fields

_MAX_READER_THREADS = 32


def validate_file_schemas(df: DataFrame, required_schema: StructType) -> None:
    """Raise a `SchemaError` for the first input file of `df` with a missing or mistyped column.

    Partition columns may come from `COLUMN=VALUE` directories instead of the file itself.
    """
    spark = df.sparkSession
    uri_cls, path_cls, reader_cls, converter_cls, metadata_converter_cls = (
        getattr(spark._jvm, class_name)
        for class_name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.ParquetFileReader",
            "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
            "org.apache.parquet.format.converter.ParquetMetadataConverter",
        )
    )
    session_state = spark._jsparkSession.sessionState()
    hadoop_conf = session_state.newHadoopConf()
    converter = converter_cls(session_state.conf())
    read_footer = reader_cls.readFooter
    skip_row_groups = metadata_converter_cls.SKIP_ROW_GROUPS

    def read_file_schema(file: str) -> StructType:
        footer = read_footer(hadoop_conf, path_cls(uri_cls(file)), skip_row_groups)
        jvm_schema = converter.convert(footer.getFileMetaData().getSchema())
        return StructType.fromJson(json.loads(jvm_schema.json()))

    files = sorted(df.inputFiles())
    with ThreadPoolExecutor(_MAX_READER_THREADS) as pool:
        for file, file_schema in zip(files, pool.map(read_file_schema, files)):
            parent_dir = file.rpartition("/")[0]
            partition_cols = [
                name for name in required_schema.names if f"/{name}=" in parent_dir
            ]
            validate_schema(
                parent_dir, file_schema, drop_fields(required_schema, *partition_cols)
            )
