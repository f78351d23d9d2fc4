"""DataFrame operators: reports, keyed metrics, write rules, integrity checks and edits.

Every operator takes a :class:`~almoner.sources.Tables` bundle (and for write
rules, an incoming batch) and returns a lazy DataFrame.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the query ``name`` returns, over views named
    like the tables. Kept beside the operators as ``<name>.sql`` and used by
    the tests as an independent statement of each result."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
