import numpy as np
import pyarrow as pa
import pytest

from cohortkit.llm import packets
from cohortkit.llm.packets import PACKET_SCHEMA, PacketExchange, unpack_entries

MESSAGE_DTYPE = np.dtype([("sender", "<u2"), ("target", "<u2")])


@pytest.mark.parametrize("tasks", [1, 4, 13, 50])
def test_all_to_all_exchange_delivers_with_bounded_packet_count(
    spark, monkeypatch, tasks
):
    monkeypatch.setattr(packets, "MOST_PACKETS", 4)
    exchange = PacketExchange.among(tasks)
    task_ids = np.arange(tasks)
    batches = (
        np.rec.fromarrays([np.full(tasks, sender), task_ids], MESSAGE_DTYPE)
        for sender in task_ids
    )
    sent = pa.concat_tables(
        exchange.send(sender, task_ids, batch) for sender, batch in enumerate(batches)
    )
    received = exchange.delivered(
        spark.createDataFrame(sent, PACKET_SCHEMA), MESSAGE_DTYPE
    ).toArrow()
    assert max(len(sent), len(received)) <= 4 * tasks
    for target in task_ids:
        entries, senders = unpack_entries(
            received.filter(received["block"].to_numpy() == target), MESSAGE_DTYPE
        )
        assert sorted(entries.tolist()) == [(sender, target) for sender in task_ids]
        assert entries["sender"].tolist() == senders.tolist()
