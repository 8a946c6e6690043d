"""Secret detection and redaction using only Spark SQL expressions.

Regex rules match well-known credential formats. In addition, every long token is scored with two
character-level Markov chains, one trained on random strings and one on ordinary identifiers, and is
flagged if it is far more likely under the first. Scanning is row-wise and requires no shuffle.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A regex rule that flags capture ``group`` if it has at least ``min_length`` characters.

    The capture group must end where the full match ends.
    """

    pattern: str
    group: int
    min_length: int


RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    "access": Rule("AKIA[A-Z0-9]{12,}", group=0, min_length=16),
    "hex": Rule("[0-9a-f]{32,}", group=0, min_length=32),
}
RANDOM = "random"
KINDS = (*RULES, RANDOM)

MAX_SAMPLE_DOCUMENTS = 2000
PLACEHOLDER = "[SECRET]"

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_CANDIDATE = Rule(_TOKEN_CHARACTER + "{16,}={0,2}", group=0, min_length=16)

# States are ASCII codes, with 0 as the start state. Smoothing spreads a fraction of each state's
# probability mass uniformly over the token alphabet, so no transition has zero probability.
_STATES = 128
_ALPHABET_SIZE = 67
_SMOOTHING = 0.05


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random string vs. identifier) for each state transition.

    A token is classified as random if its ratios sum to at least ``min_total`` and average at
    least ``min_mean`` per character.
    """

    log_ratios: tuple[float, ...]
    min_total: float = 12.0
    min_mean: float = 0.6

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score an ASCII token in nats; positive values favor a random string over an identifier."""
        ratio_strings = F.split(
            F.lit(",".join(f"{r:.4g}" for r in self.log_ratios)), ","
        )
        ratios = ratio_strings.cast("array<double>")
        return F.aggregate(
            _transition_ids(token), F.lit(0.0), lambda acc, i: acc + F.get(ratios, i)
        )

    def is_random(self, token: Column) -> Column:
        threshold = F.greatest(F.lit(self.min_total), self.min_mean * F.length(token))
        return self.log_likelihood_ratio(token) >= threshold


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Train both Markov chains on a DataFrame with ``token`` and ``is_secret`` columns.

    Samples are deduplicated; nulls and tokens with characters outside printable ASCII are dropped.
    If either class has no samples, the model flags nothing and only the regex rules apply.
    """
    valid_df = (
        samples.select("token", "is_secret")
        .dropna()
        .filter(F.col("token").rlike(r"^[!-~]+\z"))
    )
    transitions_df = valid_df.distinct().select(
        "is_secret", F.explode(_transition_ids(F.col("token"))).alias("step")
    )
    counts, totals = Counter(), Counter()
    for is_secret, transition, count in (
        transitions_df.groupBy("is_secret", "step").count().collect()
    ):
        counts[is_secret, transition] = count
        totals[is_secret, transition // _STATES] += count
    has_both_classes = len({is_secret for is_secret, _ in totals}) == 2

    def estimate_prob(is_secret: bool, transition: int) -> float:
        prob = (counts[is_secret, transition] + 1) / (
            totals[is_secret, transition // _STATES] + _ALPHABET_SIZE
        )
        return (1 - _SMOOTHING) * prob + _SMOOTHING / _ALPHABET_SIZE

    ratios = (
        estimate_prob(True, i) / estimate_prob(False, i) for i in range(_STATES**2)
    )
    return SecretModel(
        tuple(math.log(ratio) if has_both_classes else 0.0 for ratio in ratios)
    )


def labelled_samples(
    docs: DataFrame, sample_size: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate weakly labelled training tokens from about ``sample_size`` unlabelled documents.

    Positives are access key and hex rule matches, plus text digests in common key encodings.
    Negatives are tokens that no rule matches, plus phrases joined into code-style identifiers.
    """
    bucket = F.pmod(F.xxhash64("text"), F.lit(max(docs.count(), 1)))
    sampled_df = docs.filter(bucket < sample_size).select("text").dropna().distinct()

    def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), group)

    hex_digest = F.sha2("text", 256)
    b64_digest = F.base64(F.unhex(F.sha2("text", 384)))
    positives = F.concat(
        *(
            extract_matches(F.col("text"), RULES[kind].pattern)
            for kind in ("access", "hex")
        ),
        F.array(
            hex_digest,
            F.upper(hex_digest),
            b64_digest,
            F.translate(b64_digest, "+/", "-_"),
        ),
        F.array(F.lower(b64_digest), F.upper(b64_digest)),
    )
    clean_text = F.col("text")
    for rule in RULES.values():
        clean_text = F.regexp_replace(clean_text, rule.pattern, " ")

    def to_identifiers(phrase: Column) -> Column:
        delimited = (F.translate(phrase, " ", separator) for separator in "_-/")
        pascal_case = F.translate(F.initcap(phrase), " ", "")
        return F.array(pascal_case, F.upper(F.translate(phrase, " ", "_")), *delimited)

    phrases = extract_matches(F.col("text"), r"\b[A-Za-z]+ [a-z]+ [a-z]+(?=[.,])")
    negatives = F.concat(
        extract_matches(clean_text, _TOKEN_CHARACTER + "{4,}"),
        F.flatten(F.transform(phrases, to_identifiers)),
    )
    tokens_by_label = F.create_map(F.lit(True), positives, F.lit(False), negatives)
    labelled_df = sampled_df.select(
        F.explode(tokens_by_label).alias("is_secret", "tokens")
    )
    return labelled_df.select(F.explode("tokens").alias("token"), "is_secret")


def secret_spans(text: Column, model: SecretModel) -> Column:
    """Return an array of secret spans, sorted by ``start`` and then by ``KINDS`` order.

    Each span also has a ``kind`` and an exclusive ``end``; offsets are zero-based code points. The
    secret value begins at ``secret_start``, which skips the key name in an assignment. Spans of
    different kinds may overlap, e.g. when the model and a rule flag the same token. Null text
    yields an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    rule_spans = (_find_rule_spans(text, kind, rule) for kind, rule in RULES.items())
    spans = F.concat(
        *rule_spans, _find_rule_spans(text, RANDOM, _CANDIDATE, model.is_random)
    )
    return F.transform(F.sort_array(spans), lambda span: span.dropFields("order"))


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` found in ``text`` (see ``secret_spans``)."""
    return docs.select("doc_id", secret_spans(F.col("text"), model).alias("spans"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping or adjacent secrets share one placeholder. Nulls and texts without secrets are
    left unchanged.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        def join_gaps(characters: Column, ends: Column, starts: Column) -> Column:
            def extract_gap(end: Column, i: Column) -> Column:
                size = F.get(starts, i) - end
                is_boundary = (i == 0) | (i == F.size(spans))
                gap_text = F.array_join(F.slice(characters, end + 1, size), "")
                return F.when(is_boundary | (size > 0), gap_text)

            return F.array_join(F.transform(ends, extract_gap), placeholder)

        parts = F.struct(
            F.split(text, "").alias("characters"),
            F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0).alias("ends"),
            F.array_append(spans["secret_start"], F.length(text)).alias("starts"),
        )
        redacted = _bind(
            parts, lambda p: join_gaps(p["characters"], p["ends"], p["starts"])
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    secrets = F.transform(
        secret_spans(text, model), lambda span: span.dropFields("start", "kind")
    )
    return docs.withColumn("text", _bind(F.sort_array(secrets), redact))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if nested lambdas reuse it."""
    return F.transform(F.array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(log n) passes."""

    def scan_level(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    levels = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))))
    return F.aggregate(levels, values.cast("array<int>"), scan_level)


def _transition_ids(token: Column) -> Column:
    """Encode each of the token's state transitions as ``previous * _STATES + current``."""
    return _bind(
        F.transform(F.split(token, ""), lambda character: F.ascii(character)),
        lambda codes: F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(0)) * _STATES + code,
        ),
    )


def _find_rule_spans(
    text: Column,
    kind: str,
    rule: Rule,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return spans for the rule's leftmost, non-overlapping matches that contain a secret.

    Spark does not return offsets with the matches, so they are derived from a running sum of match
    and gap lengths. Gaps are only computed for texts that contain a secret.
    """

    def get_secret_length(value: Column) -> Column:
        is_long_enough = F.length(value) >= rule.min_length
        return F.when(
            is_long_enough & predicate(value) if predicate else is_long_enough,
            F.length(value),
        )

    def build_span(end: Column, lengths: Column) -> Column:
        span = F.struct(
            (end - lengths[0]).alias("start"),
            F.lit(KINDS.index(kind)).alias("order"),
            F.lit(kind).alias("kind"),
            (end - lengths[1]).alias("secret_start"),
            end.alias("end"),
        )
        return F.when(lengths[1].isNotNull(), span)

    def locate_spans(secret_lengths: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(secret_lengths))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        lengths = F.zip_with(
            matches, secret_lengths, lambda match, n: F.array(F.length(match), n)
        )
        spans = F.zip_with(
            _prefix_scan(strides, lambda a, b: a + b), lengths, build_span
        )
        has_secret = F.exists(secret_lengths, lambda length: length.isNotNull())
        return F.when(has_secret, F.array_compact(spans)).otherwise(F.array())

    candidates = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    return _bind(F.transform(candidates, get_secret_length), locate_spans)
