"""CLI entry point for ``python -m triptych`` or ``spark-submit triptych/__main__.py``."""

from triptych.cli import main

if __name__ == "__main__":
    main()
