"""DataFrame operators: warehouse loads, summaries, KPIs, cube operations, checks."""

from importlib import resources


def reference_sql(name: str) -> str:
    """Independent DuckDB SQL that states what query ``name`` returns.

    The SQL reads the raw source tables registered under their own names and
    serves as a cross-check of the DataFrame implementation.  A file may embed
    another file's query as a subquery by writing its name in double braces.
    """
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    # A file may embed another query's SQL by writing its name in double braces.
    for other in reference_sql_names():
        marker = "{{" + other + "}}"
        if marker in text:
            text = text.replace(marker, reference_sql(other))
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
