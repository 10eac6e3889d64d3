import pytest

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def texts(sample: Tables) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in sample.rows("documents")}


@pytest.fixture(scope="session")
def odd_corpus(sample: Tables, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    labels = [
        (1, None, 0),
        (2, 0, None),
        (3, 0, 0),
        (4, 1, 0),
        (4, 1, 0),
        (None, 1, 1),
        (99, 1, 1),
        (5, 7, 7),
    ]
    rows_by_table = {
        "documents": [(*row, None) for row in EDGE_CASE_ROWS],
        "labels": labels,
    }
    return sample.with_rows(tmp_path_factory.mktemp("odd_corpus"), rows_by_table)


@pytest.fixture(scope="session")
def empty_corpus(sample: Tables, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return sample.with_rows(
        tmp_path_factory.mktemp("empty_corpus"), {"documents": [], "labels": []}
    )
