"""CLI entry point. Run ``python -m riskweave`` or pass this file to ``spark-submit``."""

from riskweave.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
