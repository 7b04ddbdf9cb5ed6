"""Detect which capitalized words are person names, using evidence from the whole corpus.

A *span* is a sequence of capitalized words. A title, or a known given name followed by another word,
*introduces* the words from that position on as names. Other occurrences of such a word, in any document,
refer to the same person unless it is also an ordinary word. The regexes are fixed and detected names are
matched with a join, so the cost per text does not depend on how many people it mentions.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import with_pushdown_barrier, alias_columns
from panelspark.operators.skew import lookup_join
from panelspark.runtime import scratch_table

NamePools = Mapping[str, Sequence[str]]

# Common given names, grouped into pools by gender and script.
GIVEN_NAMES = {
    "female Latin": """Alice Amanda Amelia Amy Angela Anna Barbara Beatriz Camille Carmen Caroline Catherine Charlotte
        Chiara Christine Claire Claudia Deborah Dorothy Elena Elizabeth Emily Emma Fatima Francesca Hannah Helen Ingrid
        Isabel Jane Jennifer Jessica Julia Karen Kimberly Laura Linda Lisa Lucia Margaret Maria Marie Mary Melissa
        Michelle Monika Nancy Nicole Olivia Patricia Priya Rachel Rebecca Sandra Sarah Sofia Stephanie Susan""".split(),
    "male Latin": """Ahmed Alejandro Andrew Anthony Antonio Benjamin Bob Brian Carlos Charles Christopher Daniel David
        Diego Edward Eric Fernando Francisco George Giovanni Hans Henry Jacques James Jason Javier Jeffrey João John
        Jorge José Joseph Joshua Juan Kenneth Kevin Klaus Luis Manuel Marco Matthew Michael Miguel Mohammed Nicholas
        Patrick Paul Pedro Peter Pierre Richard Robert Ryan Samuel Stefan Steven Thomas William""".split(),
    "female Cyrillic": "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "male Cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "female Greek": "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    "male Greek": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# English, German, French and Spanish titles that precede a name, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra".split(),
    "male": "Mr Herr Monsieur Señor Sr".split(),
    None: "Dr Prof".split(),
}
# Lowercase particles that occur within surnames.
PARTICLES = "al bin da das de del della den der di do dos du ibn la le van von".split()
# Words that are often capitalized without being names. They only count as names where they are introduced.
ORDINARY_WORDS = """april august dear hello hey hi however june march may monday no please sorry sunday thanks the well
    will yes""".split()

CAPITALIZED_WORD_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}\p{L}{1,30}+"
_ALL_TITLES = [title for titles in TITLES.values() for title in titles]
_NAME_WORDS, _INVERSION = 4, ", "
_ACCENTED = "áàâãéèêíïóôõúü"
_UNACCENTED = "aaaaeeeiiooouu"


def build_span_pattern(pools: NamePools, stop_pattern: str) -> str:
    """Build the regex for a span, including titles, initials, particles and the inverted form "Smith, John".

    A span never extends into a match of ``stop_pattern``.
    """
    title = rf"(?:{'|'.join(_ALL_TITLES)})\.? "
    initials_or_particles = rf"(?:\p{{Lu}}\. ?|(?:{'|'.join(PARTICLES)}) ){{0,3}}"
    given_names = (
        "|".join(rf"\Q{name}\E" for pool in pools.values() for name in pool) or "(?!)"
    )
    lookahead = rf"(?=\p{{Lu}})(?!{title}|{stop_pattern})"
    inverted_suffix = (
        rf"(?:{_INVERSION}{lookahead}(?:{given_names})(?!\p{{L}}|[ -]\p{{Lu}}))?"
    )
    return rf"(?=\p{{Lu}})(?:(?:{title}){{1,3}}{initials_or_particles})?{CAPITALIZED_WORD_PATTERN}(?:(?:-| {initials_or_particles}){lookahead}{CAPITALIZED_WORD_PATTERN}){{0,7}}{inverted_suffix}"


def normalize_word(word: Column) -> Column:
    """Normalize a word for lookups by lowercasing it and stripping accents that vary between spellings."""
    return F.translate(F.lower(word), _ACCENTED, _UNACCENTED)


def _lookup(pairs: Iterable[tuple[str, str]], key: Column) -> Column:
    return F.try_element_at(
        F.str_to_map(F.lit(",".join(f"{word}:{value}" for word, value in pairs))), key
    )


def _lookup_name_pool(word: Column, pools: NamePools) -> Column:
    accent_map = str.maketrans(_ACCENTED, _UNACCENTED)
    pairs = [
        (name.lower().translate(accent_map), pool)
        for pool, names in pools.items()
        for name in names
    ]
    if len(dict(pairs)) < len(pairs) or any(len(names) < 2 for names in pools.values()):
        raise ValueError(
            "Each pool of given names needs at least two names, and a name may be listed only once."
        )
    return _lookup(pairs, normalize_word(word))


def _infer_pool_from_title(word: Column, titles: Column, pools: NamePools) -> Column:
    """Return the pool matching the gender implied by ``titles`` and the word's script, or null if there is none."""
    genders = [
        F.when(F.arrays_overlap(titles, F.lit(TITLES[gender])), gender)
        for gender in ("female", "male")
    ]
    scripts = [
        F.when(word.rlike(rf"\A\p{{Is{script}}}"), script)
        for script in ("Latin", "Cyrillic", "Greek")
    ]
    pool = F.concat(F.coalesce(*genders), F.lit(" "), F.coalesce(*scripts))
    return F.when(pool.isin(*pools), pool)


def _explode_span_words(spans: DataFrame, pools: NamePools) -> DataFrame:
    """Explode spans to one row per ``word``, with its position (``place``), ``is_introduced`` and inferred ``pool``.

    ``keys`` holds the join keys: the word and its bigrams with adjacent words. ``announces`` holds the keys
    that this occurrence identifies as names.
    """
    words, position, word, name_start, last_position = map(
        F.col, ("words", "place", "word", "first", "last")
    )
    is_inverted = F.col("mention").contains(_INVERSION)

    def position_if_name_start(word: Column, position: Column) -> Column:
        is_given_name = _lookup_name_pool(word, pools).isNotNull() & (
            position < last_position - is_inverted.cast("int")
        )
        return F.when(
            ~word.isin(_ALL_TITLES)
            & (F.get(words, position - 1).isin(_ALL_TITLES) | is_given_name),
            position,
        )

    def bigram_at(start: Column) -> Column:
        return F.lower(
            F.concat(F.get(words, start), F.lit(" "), F.get(words, start + 1))
        )

    df = spans.select(
        "*",
        with_pushdown_barrier(
            F.regexp_extract_all("mention", F.lit(CAPITALIZED_WORD_PATTERN), 0).alias(
                "words"
            )
        ),
    )
    df = df.withColumn("last", F.array_size(words) - 1)
    df = df.withColumn(
        "first",
        F.when(
            last_position > 0, F.array_min(F.transform(words, position_if_name_start))
        ),
    )
    df = df.select("*", F.posexplode(words).alias("place", "word")).where(
        ~word.isin(_ALL_TITLES)
    )
    is_introduced = F.coalesce(
        (position - name_start).between(0, _NAME_WORDS - 1), F.lit(False)
    )
    is_name_evidence = is_introduced | (is_inverted & (position >= last_position - 1))
    title_pool = F.when(
        (position == name_start) & (position < last_position),
        _infer_pool_from_title(word, F.slice(words, 1, name_start), pools),
    )
    name_keys = F.when(is_name_evidence, F.lower(word)), F.when(
        is_name_evidence & (position > name_start), bigram_at(position - 1)
    )
    feature_columns = alias_columns(
        is_introduced=is_introduced,
        pool=F.when(
            is_name_evidence, F.coalesce(_lookup_name_pool(word, pools), title_pool)
        ),
        keys=F.array_compact(
            F.array(F.lower(word), bigram_at(position - 1), bigram_at(position))
        ),
        announces=F.array_compact(F.array(*name_keys)),
    )
    return df.select("mention", "count", "place", "word", *feature_columns)


def _with_lowercase_flag(
    names: DataFrame, words: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add ``mostly_lower``: whether a name occurs in the corpus in lowercase at least as often as capitalized."""
    lowercase_pattern = F.lit(
        r"(?<![\p{L}\p{N}@._/-])\p{Ll}{2,}+(?![\p{L}\p{N}@_/-]|\.\p{L})"
    )
    lowercase_words = texts.select(
        *alias_columns(
            key=F.explode(F.regexp_extract_all("text", lowercase_pattern, 0)),
            lead=F.lit(1),
        )
    )
    occurrences = lookup_join(
        lowercase_words.union(words.select(F.lower("word"), -F.col("count"))),
        names.select("key"),
        ["key"],
    )
    return names.join(
        occurrences.groupBy("key").agg((F.sum("lead") >= 0).alias("mostly_lower")),
        "key",
        "left",
    )


def classify_name_words(
    spans: DataFrame, texts: DataFrame, pools: NamePools
) -> DataFrame:
    """Return each ``word`` of each span with its position (``place``) and an ``is_name`` flag.

    ``spans`` holds the distinct spans as ``mention`` and ``count``. Given names also get their ``pool``.
    Where a word is not introduced, ``ORDINARY_WORDS`` never count as names, and mostly lowercase words
    count only mid-sentence, indicated by a leading space in the span. Two words introduced as a bigram
    always count when they occur as that bigram. The result is empty if the corpus introduces no names.
    """
    words = scratch_table(_explode_span_words(spans, pools))
    key = F.col("key")
    name_keys = words.select(F.explode("announces").alias("key"), "pool")
    names = scratch_table(
        name_keys.groupBy("key").agg(F.mode("pool", deterministic=True).alias("pool"))
    )
    if names.isEmpty():
        return words.select(
            "mention", "place", "word", "pool", F.lit(False).alias("is_name")
        ).limit(0)
    word_keys = words.select(
        "mention", "place", "word", "is_introduced", F.explode("keys").alias("key")
    )
    joined = lookup_join(
        word_keys,
        _with_lowercase_flag(names, words, texts).fillna({"mostly_lower": False}),
        ["key"],
        "left",
    )
    is_ordinary_word = key.isin(ORDINARY_WORDS) | (
        F.col("mostly_lower") & ~F.col("mention").startswith(" ")
    )
    is_name = F.col("is_introduced") | (
        F.col("mostly_lower").isNotNull() & ~is_ordinary_word
    )
    aggregates = alias_columns(pool=F.max("pool"), is_name=F.bool_or(is_name))
    return scratch_table(joined.groupBy("mention", "place", "word").agg(*aggregates))
