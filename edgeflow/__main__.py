"""Entry point for `python -m edgeflow` and spark-submit."""

from edgeflow.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
