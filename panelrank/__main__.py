"""Entry point for ``python -m panelrank`` and ``spark-submit``."""

from panelrank.cli import main

if __name__ == "__main__":
    main()
