"""Find and redact passwords, keys and tokens using only built-in Spark expressions.

Regex patterns detect secrets with a known format. To find the rest, every long token is scored by two character-level
Markov chains, one trained on random strings and one on ordinary identifiers, and is flagged if it is much more likely
under the first. A scan is a projection: it needs no shuffle, and the model is embedded as a fixed-size literal.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    date_add,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    length,
    lit,
    log2,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from chainmart.functions.measures import zero_if_null
from chainmart.llm.corpus import take_bounded_sample, text_or_empty

MAX_VOCABULARY_DOCUMENTS = 2000

# Common words in identifiers, so that the model learns them even if the corpus contains no code.
IDENTIFIER_WORDS = """
    abstract access account adapter address application array async authentication back block box buffer build by byte
    cache callback check class client column config connection context controller count create data default delete error
    event exception execute factory field file find for format from function get group handler http id index init input
    instance is item java job json key length link list load lock log manager map max message method min model name
    network new node null number object of option output package parse path policy process project property provider
    proxy public query queue read request resource response result row schema server service session set size socket
    source sql state status stream string system table task test text thread time to type update url user util value
    version view window with worker write xml zone
""".split()

_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
_ALPHABET = "".join(_CHARACTER_CLASSES)
# The alphabets that keys are drawn from: hex, base32, base36, base62, letters, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_lowercase + ascii_uppercase + digits,
    ascii_lowercase + ascii_uppercase,
    ascii_lowercase + ascii_uppercase + digits + "+/",
    ascii_lowercase + ascii_uppercase + digits + "_-",
)
_ASCII_SIZE = 128
_BACKOFF_WEIGHT = 0.2
_CHUNK_CHARS = 256


@dataclass(frozen=True)
class _Pattern:
    """A secret's `value` regex and its prefix regex `lead`. Values under `min_length` are matched, then dropped."""

    kind: str
    lead: str
    value: str
    min_length: int


_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_PATTERNS = (
    _Pattern("assign", _ASSIGNMENT, "[A-Za-z0-9+/_.=-]+", 6),
    _Pattern("access", "", "AKIA[A-Z0-9]{16,}", 20),
    _Pattern("hex", "", "[0-9a-f]{24,}", 24),
)
_TOKEN = _Pattern("random", "(?<![A-Za-z0-9+/_-])", "[A-Za-z0-9+/_-]{20,}", 20)
PATTERN_KINDS = tuple(pattern.kind for pattern in _PATTERNS)


@dataclass(frozen=True)
class SecretClassifier:
    """A token classifier with one log-likelihood ratio (random string vs. identifier) per ASCII bigram.

    A token is classified as a secret if the sum over its bigrams exceeds `threshold`.
    """

    log_ratios: tuple[float, ...]
    threshold: float = 10.0

    @classmethod
    def train(cls, samples: DataFrame, threshold: float = 10.0) -> SecretClassifier:
        """Fit both Markov chains on all `samples` (``token``, ``is_secret``). Rows with a null are ignored."""
        bigrams = samples.select(
            "is_secret",
            explode(regexp_extract_all("token", lit("(?=([A-Za-z0-9+/_-]{2}))"))),
        )
        counts = {True: Counter(), False: Counter()}
        for is_secret, bigram, count in (
            bigrams.dropna().groupBy(*bigrams.columns).count().collect()
        ):
            counts[is_secret][bigram] = count
        p_secret = _transition_probabilities(counts[True])
        p_identifier = _transition_probabilities(counts[False])
        pairs = (
            chr(first) + chr(second)
            for first in range(_ASCII_SIZE)
            for second in range(_ASCII_SIZE)
        )
        log_ratios = (
            math.log(p_secret[pair] / p_identifier[pair]) if pair in p_secret else 0.0
            for pair in pairs
        )
        return cls(tuple(log_ratios), threshold)

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score an ASCII token by summing the log-likelihood ratios of its bigrams."""
        table = from_json(
            lit(str([round(ratio, 4) for ratio in self.log_ratios])), "array<double>"
        )

        def add_bigram_score(total: Column, bigram: Column) -> Column:
            return (
                total
                + table[
                    F.ascii(bigram) * _ASCII_SIZE + F.ascii(substring(bigram, 2, 1))
                ]
            )

        def add_chunk_score(total: Column, chunk: Column) -> Column:
            return aggregate(
                regexp_extract_all(chunk, lit("(?=(..))")), total, add_bigram_score
            )

        # An embedded file can be one token with millions of bigrams, so score it in chunks that overlap by a character.
        chunks = regexp_extract_all(
            token, lit(f"(?=(.{{2,{_CHUNK_CHARS + 1}}})).{{1,{_CHUNK_CHARS}}}")
        )
        return aggregate(chunks, lit(0.0), add_chunk_score)


def build_training_samples(
    docs: DataFrame, max_documents: int = MAX_VOCABULARY_DOCUMENTS, n_keys: int = 16_000
) -> DataFrame:
    """Generate synthetic training data for `SecretClassifier`, for use when no labelled findings are available.

    Positive samples are `n_keys` pseudo-random strings. Negative samples are identifiers in common naming styles:
    `n_keys` built from `IDENTIFIER_WORDS`, plus more from consecutive words in at most `max_documents` sampled `docs`.
    """
    ids = docs.sparkSession.range(n_keys)

    def choose_by_hash(choices: Column, *salt: Column) -> Column:
        return choices[pmod(xxhash64(*salt), size(choices)).cast("int")]

    def sample_n(n: int, choices: Column) -> Column:
        return transform(
            sequence(lit(1), lit(n)), lambda i: choose_by_hash(choices, col("id"), i)
        )

    alphabet = choose_by_hash(
        array(*(split(lit(letters), "") for letters in _KEY_ALPHABETS)), col("id")
    )
    secrets = ids.select(
        array_join(sample_n(32, alphabet), "").alias("token"),
        lit(True).alias("is_secret"),
    )

    trigrams = regexp_extract_all(
        text_or_empty(), lit(r"(?<!\S)([a-z]+ [a-z]+ [a-z]+)(?!\S)")
    )
    sampled = take_bounded_sample(docs.select("doc_id", "text"), max_documents).select(
        explode(trigrams).alias("run")
    )
    common = ids.select(
        sample_n(3, split(lit(" ".join(IDENTIFIER_WORDS)), " ")).alias("words")
    )
    words = col("words")
    capitalised = transform("words", lambda word: initcap(word))
    styles = array(
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join(words, separator)) for separator in ("", "_")),
        *(array_join(capitalised, separator) for separator in ("", "", "-")),
        *(concat(lit(char * 4), words[0], lit(char * 4)) for char in "_-/"),
        concat(words[0], capitalised[1], pmod(F.hash(words), lit(130)), capitalised[2]),
        concat_ws("_", words, pmod(F.hash(words), lit(3000)).cast("string")),
        concat_ws(
            "-",
            words[0],
            date_add(lit("1990-01-01"), pmod(F.hash(words), lit(15000))),
            words[1],
        ),
    )
    identifiers = common.union(sampled.select(split("run", " "))).select(
        choose_by_hash(styles, words), lit(False)
    )
    return secrets.union(identifiers)


def find_secrets(
    docs: DataFrame,
    model: SecretClassifier | None = None,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, with ``kind``, ``start`` and exclusive ``end`` in code points.

    The kinds are ``assign`` for a value assigned to a password, secret, token or API key, ``access`` for a cloud access
    key, ``hex`` for a long hexadecimal string, and ``random`` for tokens only the model detects. Secrets are sorted by
    start, then by kind in that order; different kinds may overlap. If `model` is omitted, one is trained on
    `build_training_samples(docs)`. Null text has no secrets, and null or duplicate ids don't affect detection.

    With `whole_matches`, an ``assign`` span covers the whole assignment, from its keyword to the end of its value.
    """
    scanned = _with_secrets(docs, col("doc_id"), model, whole_matches)
    return scanned.select(col("carried").alias("doc_id"), "secrets")


def redact_secrets(
    docs: DataFrame, model: SecretClassifier | None = None, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with `marker`. Other texts, including nulls, are unchanged."""
    scanned = _with_secrets(docs, struct("*"), model).withColumns(
        {
            "resumes": array_prepend(_prefix_scan(col("secrets.end"), greatest), 0),
            "chunks": when(
                size("secrets") > 0,
                regexp_extract_all("text", lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0),
            ),
        }
    )
    chunks = col("chunks")
    gap_ends = array_append("secrets.start", length("text"))
    gaps = zip_with(
        "resumes", gap_ends, lambda start, end: _slice_chunks(chunks, start, end)
    )
    segments = F.filter(gaps, lambda gap, i: (gap != "") | i.isin(0, size("secrets")))
    # Referencing the chunks a second time stops Spark from inlining their expression into the loop over the gaps.
    text = when(chunks.isNotNull(), array_join(segments, marker)).otherwise(
        col("carried.text")
    )
    return scanned.select(col("carried").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_secrets(
    docs: DataFrame,
    passthrough: Column,
    model: SecretClassifier | None,
    whole_matches: bool = False,
) -> DataFrame:
    model = model or SecretClassifier.train(build_training_samples(docs))
    patterns = (*_PATTERNS, _TOKEN)
    df = docs.select(passthrough.alias("carried"), text_or_empty().alias("text"))
    matches = {
        p.kind: regexp_extract_all("text", lit(p.lead + p.value), 0) for p in patterns
    }
    df = df.withColumns(matches)
    df = df.withColumns({p.kind: _locate(p, rank) for rank, p in enumerate(patterns)})
    model_spans = F.filter(
        _TOKEN.kind,
        lambda span: model.log_likelihood_ratio(span.value) > model.threshold,
    )
    df = df.withColumn("spans", sort_array(concat(*PATTERN_KINDS, model_spans)))

    def should_keep(span: Column, i: Column) -> Column:
        """Reject a model span that duplicates a pattern match, which would sort immediately before it."""
        previous = get("spans", i - 1)
        return (
            (span.rank < len(_PATTERNS))
            | (i == 0)
            | (previous.start != span.start)
            | (previous.end != span.end)
        )

    def get_fields(span: Column, *names: str) -> list[Column]:
        return [span[name].alias(name) for name in names]

    kinds = lit([p.kind for p in patterns])
    start = "lead_start" if whole_matches else "start"
    deduped = transform(
        F.filter("spans", should_keep),
        lambda span: struct(
            span[start].alias("start"), *get_fields(span, "rank", "end")
        ),
    )
    secrets = transform(
        sort_array(deduped),
        lambda span: struct(
            kinds[span.rank].alias("kind"), *get_fields(span, "start", "end")
        ),
    )
    return df.select("carried", "text", secrets.alias("secrets"))


def _slice_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return a substring of a text split into `chunks`. Slicing the full text would scan from its start every time."""
    first, last = (
        (position / _CHUNK_CHARS).cast("int")
        for position in (start, greatest(start, end))
    )
    joined = array_join(transform(sequence(first, last), lambda i: get(chunks, i)), "")
    return substring(joined, start % _CHUNK_CHARS + 1, end - start)


def _locate(pattern: _Pattern, rank: int) -> Column:
    """Return spans for the matches in the pattern's column. End offsets are prefix sums of gap and match lengths."""
    matches = col(pattern.kind)
    gaps = F.slice(split("text", pattern.lead + pattern.value), 1, size(matches))
    ends = _prefix_scan(
        zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
        lambda a, b: a + b,
    )

    def parse_match(match: Column) -> Column:
        value = regexp_extract(match, f"{pattern.lead}({pattern.value})", 1)
        return struct(length(match).alias("length"), value.alias("value"))

    spans = zip_with(
        ends,
        transform(matches, parse_match),
        lambda end, match: _match_span(end, rank, match),
    )
    valid_spans = F.filter(
        spans, lambda span: span.end - span.start >= pattern.min_length
    )
    return when(size(matches) > 0, valid_spans).otherwise(array())


def _match_span(end: Column, rank: int, match: Column) -> Column:
    return struct(
        (end - length(match.value)).alias("start"),
        end.alias("end"),
        lit(rank).alias("rank"),
        (end - match.length).alias("lead_start"),
        match.value.alias("value"),
    )


def _prefix_scan(values: Column, combine) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(
            acc, lambda x, i: combine(x, zero_if_null(get(acc, i - stride)))
        )

    return aggregate(
        sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
    )


def _transition_probabilities(counts: Counter) -> dict[str, float]:
    """Estimate transition probabilities, with character-class backoff to smooth unseen bigrams."""
    class_of = {
        character: members for members in _CHARACTER_CLASSES for character in members
    }
    class_counts = Counter(
        {
            (first, second): 1
            for first in _CHARACTER_CLASSES
            for second in _CHARACTER_CLASSES
        }
    )
    for (first, second), count in counts.items():
        class_counts[class_of[first], class_of[second]] += count
    probabilities = {}
    for first in _ALPHABET:
        char_total = sum(counts[first + second] for second in _ALPHABET)
        class_total = sum(
            class_counts[class_of[first], members] for members in _CHARACTER_CLASSES
        )
        for second in _ALPHABET:
            p_backoff = (
                class_counts[class_of[first], class_of[second]]
                / class_total
                / len(class_of[second])
            )
            p_bigram = (counts[first + second] + p_backoff) / (char_total + 1)
            probabilities[first + second] = (
                1 - _BACKOFF_WEIGHT
            ) * p_bigram + _BACKOFF_WEIGHT * p_backoff
    return probabilities
