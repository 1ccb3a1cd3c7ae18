from __future__ import annotations

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd corpus"),
        documents=corpus.EDGE_CASE_DOCUMENTS,
        pages=corpus.EDGE_CASE_PAGES,
        benchmark=corpus.BENCHMARK_ITEMS,
        labels=[(4, 1), (4, 1), (6, 0), (7, None), (None, 0), (99, 0)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.write_tables(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(params=["odd_corpus", "empty_corpus", "small_tables"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
