"""Command-line interface for the corpus operators: ``python -m covermill.llm QUERY DATA_DIR``."""

import inspect

from covermill.cli import main
from covermill.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}

if __name__ == "__main__":
    main(jobs=QUERIES)
