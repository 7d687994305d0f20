from types import SimpleNamespace

import pyarrow as pa

from vendaval.llm.workers import iter_text_chunks


def test_unused_memory_is_released_after_each_batch(monkeypatch):
    events = []
    monkeypatch.setattr(
        pa,
        "default_memory_pool",
        lambda: SimpleNamespace(release_unused=lambda: events.append("free")),
    )
    for chunk in iter_text_chunks(
        pa.record_batch({"text": [text]}) for text in ("one", "two")
    ):
        events += chunk["text"].to_pylist()
    assert events == ["one", "free", "two", "free"]
