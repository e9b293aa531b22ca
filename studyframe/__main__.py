"""Entry point for ``python -m studyframe`` and ``spark-submit``."""

from studyframe.cli import main

if __name__ == "__main__":
    main()
