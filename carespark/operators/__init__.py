"""DataFrame -> DataFrame operators, grouped by subject."""

from importlib import resources


def reference_sql(name: str) -> str:
    """A query stated in plain SQL (DuckDB dialect), kept beside its operator
    as an independent statement of the same rules; tests compare the two.

    ``{{other}}`` inside a statement stands for the text of ``other.sql``,
    so shared steps are written once.
    """
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        part = text[start + 2:end]
        body = resources.files(__name__).joinpath(f"{part}.sql").read_text()
        body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
        text = text[:start] + body + text[end + 2:]
    return text
