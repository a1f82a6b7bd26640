"""Entry point for ``python -m seclog`` and ``spark-submit``."""

from seclog.cli import main

if __name__ == "__main__":
    main()
