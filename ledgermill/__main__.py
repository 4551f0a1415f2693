"""Entry point for ``python -m ledgermill`` and for ``spark-submit``."""

from ledgermill.cli import main

if __name__ == "__main__":
    main()
