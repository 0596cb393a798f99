"""CLI entry point; also the application file for ``spark-submit``."""

from railtide.cli import main

if __name__ == "__main__":
    main()
