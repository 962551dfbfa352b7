import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_sentence, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, None, None),
        (None, 1, 1),
        (5, 0, 1),
        (8, 0, 0),
        (9, 0, 1),
        (99, 1, 0),
    ]
    items = [
        (1, generate_sentence(1, 15).upper()),
        (10, generate_sentence(1, 30)),
        (10, generate_sentence(1, 30)),
        (9, generate_sentence(1, 12)),
    ]
    items += [
        (None, generate_sentence(4, 10)),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "ONE"),
        (6, "a, a; a"),
        (7, "😀 漢字"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=labels,
        benchmark=items,
    )


@pytest.fixture(scope="session", params=["sample_tables", "odd_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
