"""Count the tokens in each document for a SentencePiece BPE model.

Each batch of texts is split into pre-tokens, whose boundaries no piece crosses. The distinct
pre-tokens are flattened into one symbol array. Each vectorized pass merges the best-ranked pair in
every pre-token and drops pre-tokens with no merges left. The remaining symbols are then counted.

Strings such as ``<s>`` are treated as plain text, no BOS or EOS token is added, and an empty text
has no tokens. Rows are counted independently. See :mod:`shoptrail.llm.documents` for other edge
cases.
"""

import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.batches import map_texts
from shoptrail.llm.documents import doc_id, text_or_empty

# SentencePiece's whitespace marker.
SPACE = "▁"

# One merge per pass takes quadratic time, so longer pre-tokens use an equivalent heap-based merge.
LONGEST_IN_ARRAYS = 256

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_STEPS = (0x80, 0x800, 0x10000)


class MergeTable:
    """Maps symbol pairs to their merged symbol and BPE rank. A symbol is the index of a piece."""

    def __init__(self, scores: dict[str, float]) -> None:
        vocab = {piece: symbol for symbol, piece in enumerate(scores)}
        # Sentinel for out-of-vocabulary characters and for pairs that cannot be merged.
        self.none = len(vocab)
        self._pairs = {
            self._key(vocab[piece[:split]], vocab[piece[split:]]): symbol
            for piece, symbol in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        # Add the largest possible key so that binary searches always stay in bounds.
        self._pairs[self._key(self.none, self.none)] = self.none
        self._keys, self._outcomes = map(np.array, zip(*sorted(self._pairs.items())))
        self._ranks = np.unique(
            [*(-s for s in scores.values()), np.inf], return_inverse=True
        )[1]
        char_symbols = {
            ord(piece): symbol for piece, symbol in vocab.items() if len(piece) == 1
        }
        self._characters = np.full(max(char_symbols) + 2, self.none)
        self._characters[list(char_symbols)] = list(char_symbols.values())

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        return self._characters.take(code_points, mode="clip")

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the symbol count after all merges for each sequence in the flattened array."""
        counts = np.zeros_like(lengths)
        ends = lengths.cumsum()
        is_short = (lengths > 0) & (lengths <= LONGEST_IN_ARRAYS)
        counts[is_short] = self._merge_together(
            symbols[is_short.repeat(lengths)], lengths[is_short]
        )
        for index in np.flatnonzero(lengths > LONGEST_IN_ARRAYS):
            end = ends[index]
            counts[index] = self._merge_alone(
                symbols[end - lengths[index] : end].tolist()
            )
        return counts

    def _key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left * (self.none + 1) + right

    def _merge_together(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts = lengths.copy()
        active = np.arange(len(lengths))
        candidates = np.empty_like(symbols)
        changed = np.arange(len(symbols))
        while len(active):
            ends = lengths.cumsum()
            keys = self._key(symbols[changed], symbols.take(changed + 1, mode="clip"))
            idx = self._keys.searchsorted(keys)
            candidates[changed] = np.where(
                self._keys[idx] == keys, self._outcomes[idx], self.none
            )
            candidates[ends - 1] = self.none

            # Store the position in the low bits so that rank ties resolve to the leftmost pair.
            priorities = self._ranks[candidates] << 32 | np.arange(len(symbols))
            best_pos = np.minimum.reduceat(priorities, ends - lengths) & 0xFFFFFFFF
            can_merge = candidates[best_pos] != self.none
            best_pos, offset_from_end = (
                best_pos[can_merge],
                (ends - best_pos)[can_merge],
            )
            symbols[best_pos] = candidates[best_pos]

            keep_mask = can_merge.repeat(lengths)
            keep_mask[best_pos + 1] = False
            symbols = symbols[keep_mask]
            candidates = candidates[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            counts[active] = lengths
            merged_pos = lengths.cumsum() + 1 - offset_from_end
            changed = np.concatenate([merged_pos - 1, merged_pos])
        return counts

    def _merge_alone(self, symbols: list[int]) -> int:
        count, symbols = len(symbols), [self.none, *symbols, self.none]
        prev_pos = list(range(-1, count + 1))
        next_pos = list(range(1, count + 3))
        heap = []

        def lookup_merge(left: int) -> int:
            return self._pairs.get(
                self._key(symbols[left], symbols[next_pos[left]]), self.none
            )

        def push_candidate(left: int) -> None:
            if (merged_symbol := lookup_merge(left)) != self.none:
                heapq.heappush(
                    heap, (self._ranks.item(merged_symbol), left, merged_symbol)
                )

        for position in range(1, count):
            push_candidate(position)
        while heap:
            _, left, merged_symbol = heapq.heappop(heap)
            if lookup_merge(left) == merged_symbol:
                right = next_pos[left]
                symbols[left], symbols[right] = merged_symbol, self.none
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                count -= 1
                push_candidate(prev_pos[left])
                push_candidate(left)
        return count


class PieceCounter:
    """Token counter for SentencePiece BPE models with byte fallback.

    Counting calls SentencePiece only for normalization. Other model types are rejected by checking
    that the counts for the model's own pieces match SentencePiece's.
    """

    def __init__(self, model_file: str) -> None:
        self._model = model = SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        regular_ids = [
            i
            for i in range(model.piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        self._merges = MergeTable(scores)

        probes = [*scores, "".join(list(scores)[:2000]), "\U0010fffd"]
        if self.count(probes).tolist() != list(
            map(len, model.encode(probes, num_threads=1))
        ):
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback"
            )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens = pc.split_pattern(
            pa.array(map(self._separated, texts), pa.string()), " "
        )
        dict_encoded = pre_tokens.values.dictionary_encode()
        counts = self._count_pre_tokens(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        return np.add.reduceat(counts, pre_tokens.offsets.to_numpy()[:-1])

    def _separated(self, text: str) -> str:
        """Normalize the text and insert a space delimiter before each run of whitespace markers."""
        return (
            self._model.normalize(text)
            .replace(SPACE, f" {SPACE}")
            .replace(f"{SPACE} ", SPACE)
        )

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(pre_tokens).to_numpy().astype(np.int64)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(pre_tokens)], pre_tokens), ""
        )
        code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<i4")
        symbols = self._merges.symbols_of(code_points)
        counts = self._merges.surviving(symbols, lengths)

        # Byte fallback: an out-of-vocabulary character never merges and yields one token per byte.
        oov_pos = np.flatnonzero(symbols == self._merges.none)
        extra_bytes = np.searchsorted(_UTF8_STEPS, code_points[oov_pos], side="right")
        np.add.at(
            counts, lengths.cumsum().searchsorted(oov_pos, side="right"), extra_bytes
        )
        return counts


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    ``model_file`` is read on the driver and sent to the executors, which need no local copy.
    """
    counter = PieceCounter(model_file)

    def count_batch(texts: list[bytes]) -> tuple[list[int], np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        return list(map(len, texts)), counter.count(decoded)

    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    counts = map_texts(texts, count_batch, "n_bytes bigint, n_tokens bigint")
    return counts.withColumn("over_limit", col("n_tokens") > limit)
