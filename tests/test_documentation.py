import re
from pathlib import Path

from rowmend import queries
from tests.support.compare import assert_rows_equal

REPO_ROOT = Path(__file__).parents[1]


def test_docs_list_every_query_with_its_docstring():
    documented = re.findall(
        r"^\| `(\w+)` \| (.*) \|$",
        (REPO_ROOT / "docs" / "queries.md").read_text(),
        re.MULTILINE,
    )
    assert {
        (name, query.__doc__) for name, query in queries.catalogue().items()
    } <= set(documented)


def test_readme_example_runs(spark, table):
    listings = [
        (1, "a", "bombay ", -5, 30, 1),
        (2, "a", "Mumbai", -5, 30, 1),
        (3, "b", None, None, 2000, None),
    ]
    flats_df = table(
        listings,
        "listing_id long, agency string, town string, rent int, area double, rooms int",
    )
    namespace = {"spark": spark, "flats": flats_df}
    exec(
        re.search(
            r"```python\n(.*?)```", (REPO_ROOT / "README.md").read_text(), re.DOTALL
        )[1],
        namespace,
    )
    assert_rows_equal(
        namespace["clean"],
        [(1, "a", "Mumbai", 0.0, 30.0, 1.0), (3, "b", "Mumbai", 0.0, 1000.0, 1.0)],
    )
