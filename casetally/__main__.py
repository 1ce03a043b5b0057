"""Entry point for `python -m casetally` and for `spark-submit`."""

from casetally.cli import main

if __name__ == "__main__":
    main()
