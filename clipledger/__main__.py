"""Entry point for ``python -m clipledger`` and ``spark-submit``."""

from clipledger.cli import main

if __name__ == "__main__":
    main()
