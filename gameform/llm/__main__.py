"""Entry point for running the corpus operators with `python -m gameform.llm`."""

from gameform.llm.cli import main

if __name__ == "__main__":
    main()
