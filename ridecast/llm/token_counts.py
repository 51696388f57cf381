"""Count the tokens in texts without materializing the tokens.

The tokenizer is compiled into a transducer whose transitions emit counts (:mod:`ridecast.llm.bpe_transducer`). Each
task concatenates its texts and scans them in chunks (:mod:`ridecast.llm.state_scan`). Counting requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.batches import numbers, share, slice_batches
from ridecast.llm.bpe_transducer import END_OF_TEXT, compile_tokenizer
from ridecast.llm.state_scan import TransitionTable, scan
from ridecast.session import ensure_parallelism

_TEXT_BYTES_PER_BATCH = 8 << 20


class TokenCounter:
    """Counts tokens by scanning ``window_chunks`` chunks of ``chunk_symbols`` characters at a time.

    Broadcast the instance so that each Python worker reuses its compiled transitions across tasks. To bound memory
    use, the cache is reset once it exceeds ``max_states`` states. None of these sizes affects the counts.
    """

    def __init__(
        self,
        path: str,
        chunk_symbols: int = 128,
        window_chunks: int = 8192,
        max_states: int = 600_000,
    ):
        self._transducer = compile_tokenizer(path)
        self._chunk_symbols = chunk_symbols
        self._window = chunk_symbols * window_chunks
        self._max_states = max_states
        self._table: TransitionTable | None = None

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        stream = "".join(map(self._transducer.symbols, texts))
        state = self._transducer.start
        running_total = 0
        totals = [np.zeros(1, np.int64)]
        for start in range(0, len(stream), self._window):
            window = stream[start : start + self._window]
            padded = window + END_OF_TEXT * (-len(window) % self._chunk_symbols)
            symbols = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<i4")
            positions = np.append(
                np.flatnonzero(symbols[: len(window)] == ord(END_OF_TEXT)),
                len(window) - 1,
            )
            table = self._table_with_room()
            counts, end_state_id = scan(
                table,
                table.number(state),
                symbols.reshape(-1, self._chunk_symbols),
                positions,
            )
            totals.append(running_total + counts[:-1])
            state = table.states[end_state_id]
            running_total = running_total + counts[-1]
        return np.diff(np.concatenate(totals))

    def _table_with_room(self) -> TransitionTable:
        if self._table is None or len(self._table.states) > self._max_states:
            self._transducer.forget()
            self._table = TransitionTable(self._transducer)
        return self._table


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the UTF-8 size and token count of ``text``.

    ``tokenizer_path`` points to a BPE tokenizer in a ``tokenizers`` or SentencePiece file. No BOS or EOS token is
    added. Matching each library, a special token string in a text is one token for ``tokenizers`` and plain text for
    SentencePiece.

    Null and empty texts get zero for both columns. Texts of any length are counted in full, one window at a time, and
    invalid UTF-8 bytes count as U+FFFD. Every row is counted independently, including duplicates. Existing columns of
    the same names are overwritten, only ``text`` is read, and empty input gives empty output.
    """
    counter = share(docs.sparkSession, TokenCounter(tokenizer_path))

    def count_batch(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _TEXT_BYTES_PER_BATCH
        )
        decoded = (
            (text.decode(errors="replace") for text in numbers(batch["text"]))
            for batch in batches
        )
        return pa.array(
            np.concatenate(
                [counter.value.count(batch_texts) for batch_texts in decoded]
            )
        )

    data = F.coalesce("text", F.lit("")).cast("binary")
    count_columns = {
        "n_bytes": F.length(data).cast("bigint"),
        "n_tokens": F.arrow_udf(count_batch, "bigint")(data),
    }
    return ensure_parallelism(docs).withColumns(count_columns)
