"""Entry point for `python -m tallyhawk` and spark-submit."""

from tallyhawk.cli import main

if __name__ == "__main__":
    main()
