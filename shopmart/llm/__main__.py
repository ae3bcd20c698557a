"""Entry point for running the corpus jobs with `python -m shopmart.llm` or `spark-submit`."""

from shopmart.llm.cli import main

if __name__ == "__main__":
    main()
