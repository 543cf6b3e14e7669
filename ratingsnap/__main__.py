"""CLI entry point for ``python -m ratingsnap`` and ``spark-submit``."""

from ratingsnap.cli import main

if __name__ == "__main__":
    main()
