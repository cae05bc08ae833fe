"""Entry point for `python -m namepoll` and for spark-submit."""

from namepoll.cli import main

if __name__ == "__main__":
    main()
