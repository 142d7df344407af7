import tracemalloc

from tetralens.operators.python_tasks import flat_map


def test_flat_map_deserializes_large_rows_in_small_chunks(spark):
    def measure_peak_memory(number, text):
        if number == 0:
            tracemalloc.start()
        _, peak = tracemalloc.get_traced_memory()
        if number == 19_999:
            tracemalloc.stop()
        return [(number, len(text), peak)] if number % 1_000 == 999 else []

    # The second of two batches loads while tracemalloc is active. Its text must not be in memory twice.
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id AS number", "repeat('x', 3000) AS text"
    )
    actual = flat_map(
        df, measure_peak_memory, "number long, size long, peak long"
    ).collect()
    assert [row[:2] for row in actual] == [
        (n, 3_000) for n in range(999, 20_000, 1_000)
    ]
    assert 0 < actual[-1].peak < 10_000 * 3_000 + 4 * 2**20
