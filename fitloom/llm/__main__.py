"""Entry point for `python -m fitloom.llm`: runs the `fitloom` CLI with the corpus report jobs registered."""

import importlib

from fitloom.cli import main

if __name__ == "__main__":
    importlib.import_module("fitloom.llm.queries")
    main()
