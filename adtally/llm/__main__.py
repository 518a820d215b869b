"""Entry point for the corpus operators. Run with `python -m adtally.llm` or spark-submit."""

from adtally.llm.cli import main

if __name__ == "__main__":
    main()
