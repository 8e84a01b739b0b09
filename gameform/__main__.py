"""Entry point for `python -m gameform` and `spark-submit`."""

from gameform.cli import main

if __name__ == "__main__":
    main()
