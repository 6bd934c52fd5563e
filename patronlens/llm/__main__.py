"""CLI entry point for the corpus queries: ``python -m patronlens.llm``."""

from patronlens.cli import main
from patronlens.llm import queries
from patronlens.queries.catalog import get_module_queries

if __name__ == "__main__":
    main(queries=get_module_queries(queries))
