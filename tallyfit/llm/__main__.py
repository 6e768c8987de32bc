"""Entry point for ``python -m tallyfit.llm``."""

from tallyfit.llm.commands import main

if __name__ == "__main__":
    main()
