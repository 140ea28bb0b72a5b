"""Entry point for ``python -m cellmood`` and for spark-submit."""

from cellmood.cli import main

if __name__ == "__main__":
    main()
