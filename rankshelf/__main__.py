"""Entry point for ``python -m rankshelf``, also usable as the ``spark-submit`` application file."""

from rankshelf.cli import main

if __name__ == "__main__":
    main()
