"""Entry point for `python -m statline` and spark-submit."""

from statline.cli import main

if __name__ == "__main__":
    main()
