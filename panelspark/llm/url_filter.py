"""Allow or block pages by URL, using site rules first and then weighted terms matched with Aho-Corasick."""

import math
import string
import unicodedata
from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.documents import nest_row, text_or_empty, unnest_row

ALLOW, BLOCK = "allow", "block"
# Rules and terms are serialized with each task. Exceeding this combined limit raises an error.
MAX_ENTRIES = 5_000_000

# Terms that on their own indicate adult content, malware or piracy.
STRICT_TERMS = """camgirl camgirls camsex gangbang hentai keygen livesex milf onlinecasino porn porno pornography
    pornos sexcam sexchat warez xxx""".split()
# Gambling, adult, pharmacy, loan and advertising spam terms that are also ordinary words or have legitimate uses.
SOFT_TERMS = """adclick ads adserver adult affiliate bet bets betting bonus cams casino casinos cheap cialis click
    crack dating escort escorts fetish free gambling hookup jackpot loan loans lottery naked nude payday pharmacy
    pills poker popunder prize replica roulette sex sexy slots spam torrent track tracker viagra webcam win""".split()
# Soft terms that are common in the paths and query strings of legitimate shops and blogs, but rare in their hostnames.
COMMON_TERMS = "ads affiliate cheap click free loan loans prize spam track tracker webcam win".split()


class Rule(NamedTuple):
    """Applies ``verdict`` to URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def build_term_weights(
    strict_terms: Iterable[str] = STRICT_TERMS,
    soft_terms: Iterable[str] = SOFT_TERMS,
    soft_hits: int = 2,
) -> dict[str, float]:
    """Build weights such that one strict term, or ``soft_hits`` distinct soft terms, sum to 1."""
    if soft_hits < 2:
        raise ValueError(
            "soft_hits must be at least 2; a term that blocks alone is strict."
        )
    return dict.fromkeys(soft_terms, 1 / soft_hits) | dict.fromkeys(strict_terms, 1.0)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if there is no ``://``."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", unquote(text)).casefold()


def _boundary_anchored_matches(
    matches: Iterable[tuple[str, int, int, bool]],
) -> Iterator[tuple[str, int, int]]:
    """Yield matches that, in scan order, start at a word boundary or directly follow a yielded match of another term."""
    terms_by_end = {}
    for term, scan_start, scan_end, at_boundary in matches:
        if at_boundary or terms_by_end.get(scan_start, set()) - {term}:
            terms_by_end.setdefault(scan_end, set()).add(term)
            yield term, scan_start, scan_end


def _find_terms(url: str, automaton: ahocorasick.Automaton) -> list[str]:
    """Return the distinct terms that form whole words, alone or concatenated: "freebets" has two, "essex" none."""
    text = f" {_normalize_text(url)} "
    matches = [
        (term, last_index + 1 - len(term), last_index + 1)
        for last_index, term in (automaton.iter(text) if len(automaton) else ())
    ]
    left_anchored = list(
        _boundary_anchored_matches(
            (term, start, end, not text[start - 1].isalpha())
            for term, start, end in matches
        )
    )
    fully_anchored = _boundary_anchored_matches(
        (term, end, start, not text[end].isalpha())
        for term, start, end in reversed(left_anchored)
    )
    return sorted({term for term, *_ in fully_anchored})


def _find_longest_rule(
    host: str, path: str, rules_by_host: Mapping[str, list[Rule]], max_labels: int
) -> Rule | None:
    labels = host.split(".")[-max_labels:]
    domains = (".".join(labels[start:]) for start in range(len(labels)))
    matching_rules = [
        rule
        for domain in domains
        for rule in rules_by_host.get(domain, ())
        if path.startswith(rule.path)
    ]
    return max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK, rule.host),
        default=None,
    )


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    terms: Mapping[str, float] | None = None,
    *,
    common_terms: Collection[str] = COMMON_TERMS,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits``, ``soft_hits`` and ``terms`` to ``pages``.

    The longest matching rule sets the verdict, with block rules winning ties. If no rule matches, a URL
    is blocked when the weights of its distinct ``terms`` sum to at least 1; a term that reaches 1 alone is
    strict. Terms are matched against the whole URL after percent-decoding, NFKC normalization and case
    folding. A soft term in ``common_terms`` counts at half weight unless it appears in the host.

    Every row, including duplicates, is classified independently and returned, with no shuffle. Null and
    empty URLs are allowed. A URL without ``://`` has no host but is still searched, and long URLs are
    searched in full. Existing columns with the same names are overwritten. Empty input returns no rows.
    """
    rules = [Rule(*rule) for rule in rules]
    weights = {
        _normalize_text(term): weight
        for term, weight in (build_term_weights() if terms is None else terms).items()
    }
    if len(rules) + len(weights) > MAX_ENTRIES:
        raise ValueError(f"There may be at most {MAX_ENTRIES} rules and terms.")
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules) or any(
        t != t.strip() or not t for t in weights
    ):
        raise ValueError(
            f"A verdict is {ALLOW} or {BLOCK}, and a term is not empty and has no outer white space."
        )
    rules_by_host = {}
    max_labels = max((rule.host.count(".") for rule in rules), default=0) + 1
    for rule in rules:
        rules_by_host.setdefault(rule.host, []).append(rule)
    common_soft_terms = {
        term for term in map(_normalize_text, common_terms) if weights.get(term, 1) < 1
    }

    def classify_url(
        url: str, host: str, path: str, automaton: ahocorasick.Automaton
    ) -> tuple:
        matched_terms = _find_terms(url, automaton)
        rule = _find_longest_rule(host, path, rules_by_host, max_labels)
        half_weight_terms = common_soft_terms.intersection(matched_terms).difference(
            _find_terms(host, automaton) if matched_terms else ()
        )
        score = math.fsum(
            weights[term] / 2 if term in half_weight_terms else weights[term]
            for term in matched_terms
        )
        term_verdict = BLOCK if score >= 1 - 1e-9 else ALLOW
        strict_hits = sum(weights[term] >= 1 for term in matched_terms)
        return (
            rule and rule.host + rule.path,
            rule.verdict if rule else term_verdict,
            strict_hits,
            len(matched_terms) - strict_hits,
            matched_terms,
        )

    string_type, int_type = pa.string(), pa.int32()
    fields = {
        "rule": string_type,
        "verdict": string_type,
        "strict_hits": int_type,
        "soft_hits": int_type,
        "terms": pa.list_(string_type),
    }

    @F.arrow_udf(
        "rule string, verdict string, strict_hits int, soft_hits int, terms array<string>"
    )
    def classify_urls_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for columns in batches:
            rows = zip(*(values.to_pylist() for values in columns))
            yield pa.array(
                [classify_url(*row, automaton) for row in rows], pa.struct(fields)
            )

    url = F.make_valid_utf8(text_or_empty(url_column))
    host, path = parse_host_and_path(url)
    rows = nest_row(pages, url=url, host=host, path=path)
    # The UDF is deterministic, but marking it nondeterministic stops filter pushdown from evaluating it twice.
    rows = rows.withColumn(
        "judged", classify_urls_udf.asNondeterministic()("url", "host", "path")
    )
    result_columns = {name: F.col("judged")[name] for name in fields}
    return unnest_row(
        rows, {"host": F.col("host"), "path": F.col("path")} | result_columns
    )
