"""Entry point for ``python -m matchledger`` and spark-submit."""

from matchledger.cli import main

if __name__ == "__main__":
    main()
