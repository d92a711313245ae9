"""Entry point for `python -m twintape` and for spark-submit."""

from twintape.cli import main

if __name__ == "__main__":
    main()
