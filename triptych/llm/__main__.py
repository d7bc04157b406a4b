"""Command-line entry point for running a predefined corpus query."""

from triptych.cli import run_query
from triptych.llm import queries
from triptych.plans.registry import public_functions

if __name__ == "__main__":
    run_query("triptych.llm", public_functions(queries))
