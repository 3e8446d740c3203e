"""Entry point for `python -m ratelake` and `spark-submit`."""

from ratelake.cli import main

if __name__ == "__main__":
    main()
