"""Tests for PII surrogates. All names, addresses, numbers and credentials here are synthetic."""

import hmac
import ipaddress
import itertools
import re
import time

import pytest
import xxhash
from pyspark.sql import functions as F

from panelspark.llm import entities, jobs, surrogates
from panelspark.llm.person_names import GIVEN_NAMES
from panelspark.llm.surrogates import assign_surrogates, hmac_sha256, replace_entities
from panelspark.runtime import scratch_table
from tests.llm.support import (
    documents,
    random_text,
    collect_dicts,
    collect_tuples,
    with_clashing_columns,
)
from tests.support.frames import physical_plan

KEY = "a key made up for the tests"
MENTIONS = {
    "Jo.Brandt+x7@mail.example.org": "email",
    "иван@почта.рф": "email",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "900-12-3456": "national_id",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "2001:db8::8a2e:370:7334": "ipv6",
    'API_KEY = "0123456789ABCDEF0123"': "secret",
    "ghp_madeUpForTheTests0123456789": "secret",
    "192.0.2.17": "ipv4",
}
INJECTED_PII_PATTERN = r'[\w.]+@[\w.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d{1,3}(?:\.\d{1,3}){3}\b|(?<=")[0-9a-fA-F]{40}'


def replaced(spark, texts, key=KEY) -> list[str]:
    return [
        row["text"]
        for row in collect_dicts(
            replace_entities(documents(spark, enumerate(texts)), key)
        )
    ]


def shape(text: str) -> str:
    for char_class, symbol in (
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[0-9]", "9"),
        ("[а-я]", "я"),
        ("[А-Я]", "Я"),
    ):
        text = re.sub(char_class, symbol, text)
    return text


def test_job_replaces_corpus_pii_without_python_udfs(
    spark, corpus_dir, corpus, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        surrogates,
        "scratch_table",
        lambda df: plans.append(physical_plan(df)) or scratch_table(df),
    )
    result = jobs.pii_surrogates(spark, corpus_dir)
    assert not re.search("Python|Pandas|Arrow", "".join(plans) + physical_plan(result))
    for row, doc in zip(collect_dicts(result), corpus, strict=True):
        pii_values = re.findall(INJECTED_PII_PATTERN, doc["text"] or "", re.IGNORECASE)
        assert row["n_entities"] == len(pii_values) and not any(
            value in row["text"] for value in pii_values
        )
        assert pii_values or row["text"] == doc["text"]


def test_surrogates_preserve_type_and_format_and_depend_on_key(spark):
    texts = [f"see {mention}, then" for mention in MENTIONS]
    rows = collect_dicts(replace_entities(documents(spark, enumerate(texts)), KEY))
    assert [
        [replacement["kind"] for replacement in row["replacements"]] for row in rows
    ] == [[kind] for kind in MENTIONS.values()]
    masked = [row["text"].removeprefix("see ").removesuffix(", then") for row in rows]
    assert (
        not set(masked) & set(MENTIONS)
        and list(map(shape, masked[:-1])) == list(map(shape, MENTIONS))[:-1]
    )

    (
        email,
        _,
        phone,
        dotted_phone,
        uk_phone,
        card,
        unspaced_card,
        _,
        iban,
        ipv6,
        secret,
        token,
        ipv4,
    ) = masked
    assert (
        email.endswith(".org")
        and uk_phone.startswith("+44 ")
        and token.startswith("ghp_")
    )
    assert (
        re.sub(r"\D", "", phone) == "1" + dotted_phone.replace(".", "")
        and card.replace(" ", "") == unspaced_card
    )
    assert (
        unspaced_card[0] == "4"
        and sum(
            sum(divmod(int(x) * (2 - n % 2), 10)) for n, x in enumerate(unspaced_card)
        )
        % 10
        == 0
    )
    assert (
        iban[:2] == "GB"
        and int(
            "".join(str(int(x, 36)) for x in (iban[4:] + iban[:4]).replace(" ", ""))
        )
        % 97
        == 1
    )
    assert re.fullmatch('API_KEY = "[0-9A-F]{20}"', secret)
    assert (ipaddress.ip_address(ipv4).version, ipaddress.ip_address(ipv6).version) == (
        4,
        6,
    )
    assert replaced(spark, texts[::-1])[::-1] == [row["text"] for row in rows]
    assert not set(replaced(spark, texts, "another key")) & {
        row["text"] for row in rows
    }


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Silvestre met Peter Silvestre . Silvestre told Maria",
        "ask Dr. Silvestre",
    ]
    texts.append("Анна Петрова и Иван Петров")
    family, doctor, russian, other_doc = map(
        str.split, replaced(spark, [*texts, "Silvestre and Maria"])
    )
    assert (
        family[0] == family[8] != "Maria" and family[0] in GIVEN_NAMES["female Latin"]
    )
    assert family[3] != "Peter" and family[3] in GIVEN_NAMES["male Latin"]
    assert family[1] == family[4] == family[6] == doctor[2] != "Silvestre" and shape(
        family[1]
    ) == shape("Silvestre")
    assert (
        russian[0] in GIVEN_NAMES["female Cyrillic"]
        and russian[3] in GIVEN_NAMES["male Cyrillic"]
    )
    assert russian[1] == russian[4] + "а" != "Петрова" and re.fullmatch(
        "[А-Я][а-я]{3}ов", russian[4]
    )
    assert doctor[:2] == ["ask", "Dr."] and other_doc == [family[1], "and", family[0]]


def test_surrogates_do_not_collide_with_unreplaced_names(spark):
    name_pools = {"female Latin": ["Mary", "Alice", "Emma"]}
    docs = documents(
        spark, [(1, "Mary Smith met Alice. Mary thanked Alice."), (2, "Emma left")]
    )
    first, second = (
        row["text"]
        for row in collect_dicts(replace_entities(docs, "k", given_names=name_pools))
    )
    assert re.fullmatch(
        r"([A-Z][a-z]+-[A-Z][a-z]+) [A-Z][a-z]{4} met Alice\. \1 thanked Alice\.", first
    )
    assert "Smith" not in first and second == "Emma left"


def test_detects_common_name_formats_and_infers_gender_from_titles(spark):
    female, male = (
        "(?:" + "|".join([*GIVEN_NAMES[f"{gender} Latin"], "-"]) + ")+"
        for gender in ("female", "male")
    )
    expected = {
        "Mrs. Winifred Oakes and Mr. Dunstan Oakes": rf"Mrs\. {female} (\w{{5}}) and Mr\. {male} \1",
        "Ask Kevin Brown": rf"Ask {male} \w{{5}}",
        "José García, María López": rf"{male} \w{{6}}, {female} \w{{5}}",
        "John F. Kennedy": rf"{male} F\. \w{{7}}",
        "Maria da Silva-Costa": rf"{female} da \w{{5}}-\w{{5}}",
        "Whitlock, Peter": rf"\w{{8}}, {male}",
        "Mr. van der Berg": r"Mr\. van der \w{4}",
        "王小明先生": r"\w{3}先生",
        "السيدة فاطمة": r"السيدة \w{5}",
        "020 7946 0958 is +44 20 7946 0958": r"0(\d\d \d{4} \d{4}) is \+44 \1",
        "06 12 34 56 78": r"0\d( \d\d){4}",
    }
    masked = replaced(spark, expected)
    assert [
        text
        for text, pattern in zip(masked, expected.values())
        if not re.fullmatch(pattern, text)
    ] == []
    pii_values = "Winifred Dunstan Oakes Brown García López Kennedy Silva Costa Whitlock Berg 小明 فاطمة 7946".split()
    assert not [word for word in (*pii_values, "12 34 56") if word in " ".join(masked)]


def test_common_words_and_numbers_with_invalid_checksums_are_unchanged(spark):
    non_pii_texts = [
        "Will you come in May?",
        "Brown bread is brown, so brown, all brown.",
        "at 20240131123045",
    ]
    non_pii_texts += [
        "order 123456789012345",
        "GB83 WEST 1234 5698 7654 32",
        "The New York Times",
    ]
    pii_texts = [
        "Dr. Will May",
        "Will May left",
        "Kevin Brown",
        "so said Brown",
        "Thanks, John",
        "378282246310005",
    ]
    *unchanged, titled, untitled, full_name, surname_only, sign_off, card = replaced(
        spark, non_pii_texts + pii_texts
    )
    assert unchanged == non_pii_texts and not {
        titled,
        untitled,
        full_name,
        surname_only,
        sign_off,
        card,
    } & set(pii_texts)
    assert (
        untitled == f"{titled[4:]} left"
        and surname_only == f"so said {full_name.split()[1]}"
        and sign_off.startswith("Thanks, ")
    )


def test_runtime_scales_to_long_text_with_many_names(spark):
    def time_replacement(count: int) -> float:
        names = map(
            "".join,
            itertools.islice(
                itertools.product("BDKLMNRT", *["aeiu", "dlmnrst"] * 4), count
            ),
        )
        start_time = time.perf_counter()
        [text] = replaced(
            spark, [" ".join(f"Dr. {name} saw {name} and" for name in names)]
        )
        assert len(set(re.findall(r"Dr\. (\w{9}) saw \1 and", text))) == count
        return time.perf_counter() - start_time

    assert time_replacement(16_000) < 5 * time_replacement(1_000)


def reference_surrogates(numbers: set[str], key: bytes) -> dict[str, str]:
    """Assign surrogates to national IDs in plain Python, one entity and one digit at a time."""

    def generate_candidate(entity: str, attempt: int) -> str:
        digest = (
            hmac.digest(key, f"{attempt}\nnational_id\n{entity}".encode(), "sha256")
            .hex()
            .encode()
        )
        seed = xxhash.xxh64_intdigest(digest, 42)
        positions = range(len(entity) + attempt // 8)
        return "".join(
            str(xxhash_long(position.to_bytes(4, "little"), seed) % 10)
            for position in positions
        )

    def xxhash_long(data: bytes, seed: int) -> int:
        return int.from_bytes(xxhash.xxh64_digest(data, seed), "big", signed=True)

    assigned = {}
    for attempt in itertools.takewhile(
        lambda _: len(assigned) < len(numbers), itertools.count()
    ):
        for entity in sorted(numbers - assigned.keys()):
            if generate_candidate(entity, attempt) not in {
                *numbers,
                *assigned.values(),
            }:
                assigned[entity] = generate_candidate(entity, attempt)
    return assigned


def test_assignment_collision_handling_and_replacement_match_reference(spark):
    dense_ids = set(map(str, range(10, 35)))
    entities_df = spark.createDataFrame(
        [("national_id", number) for number in dense_ids], "kind string, entity string"
    )
    assert dict(
        collect_tuples(assign_surrogates(entities_df, b"k"), "entity", "surrogate")
    ) == reference_surrogates(dense_ids, b"k")

    texts = [
        "900-12-3456",
        "First 900-12-3456, Then 901-00-0001 and 900-12-3456. The End",
        "Nothing Here",
    ]
    assigned = reference_surrogates({"900123456", "901000001"}, KEY.encode())

    def format_surrogate(match: re.Match) -> str:
        return "{}{}{}-{}{}-{}{}{}{}".format(*assigned[match[0].replace("-", "")])

    assert replaced(spark, texts) == [
        re.sub(r"\d{3}-\d\d-\d{4}", format_surrogate, text) for text in texts
    ]


def test_name_surrogates_are_unique_with_or_without_preserved_suffix(spark):
    names = [
        "".join(letters)
        for letters in itertools.product("BDKLMNRT", "aeiu", "dlmnt", "ae")
    ]
    masked = {
        text.removeprefix("Dr. ")
        for text in replaced(spark, [f"Dr. {name}" for name in names])
    }
    assert len(masked - set(names)) == len(names)


def test_entity_gets_same_surrogate_regardless_of_formatting(spark):
    token = "ghp_madeUpForTheTests0123456789"
    texts = [
        "+44 20 7946 0958 or +442079460958",
        "+238 555 01 23 or +2385550123",
        f'token = "{token}" or {token}',
    ]
    *phones, tokens, names = replaced(
        spark, [*texts, "Maria Silveira or MARIA SILVEIRA"]
    )
    assert all(
        spaced.replace(" ", "") == unspaced
        for spaced, unspaced in (text.split(" or ") for text in phones)
    )
    assert [text.split()[0] for text in phones] == ["+44", "+238"] and not set(
        phones
    ) & set(texts)
    assert re.fullmatch(r'token = "(ghp_\w+)" or \1', tokens) and token not in tokens
    title_case, upper_case = names.split(" or ")
    assert title_case.upper() == upper_case != "MARIA SILVEIRA" and shape(
        title_case
    ).endswith(" Aaaaaaaa")


def test_pem_keys_jwts_and_mac_addresses_preserve_structure(spark):
    body = "bWFkZSB1cCBmb3IgdGhl+/\nIHRlc3RzLCBubyBrZXk="
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    jwt = "eyJmadeUpForTheTests0.eyJmadeUpClaims.madeUpSignature"
    texts = [
        f"{pem_boundary.format('BEGIN')}\n{body}\n{pem_boundary.format('END')}",
        f"Bearer {jwt}",
        jwt,
    ]
    texts.append("00:00:5E:00:53:AF")
    masked = pem_block, auth_header, masked_jwt, mac_address = replaced(spark, texts)
    assert not set(masked) & set(texts) and list(map(shape, masked)) == list(
        map(shape, texts)
    )
    assert pem_block.split("\n")[::3] == texts[0].split("\n")[::3] and not set(
        pem_block.split()
    ) & set(body.split())
    assert (
        auth_header == f"Bearer {masked_jwt}"
        and masked_jwt.startswith("eyJ")
        and re.fullmatch("[0-9A-F:]+", mac_address)
    )


def test_skipping_plain_words_does_not_drop_mentions(spark, corpus, monkeypatch):
    assignments = [
        f"password{' ' * gap}{separator} madeup123"
        for gap in range(4)
        for separator in ":="
    ]
    pii_texts = [
        f"see, also.\n{mention} then"
        for mention in (*MENTIONS, *assignments, "ab:cd:ef:ab:cd:ef", "Dr. Roe")
    ]
    docs = documents(spark, enumerate([*pii_texts, *(doc["text"] for doc in corpus)]))

    def extract_mentions() -> list[tuple]:
        pattern = entities.build_mention_pattern()
        return collect_tuples(
            docs.select(
                "doc_id", F.regexp_extract_all("text", pattern, 0).alias("mentions")
            )
        )

    actual = extract_mentions()
    monkeypatch.setattr(entities, "_PLAIN_WORD", "(?!)")
    assert actual == extract_mentions() and all(
        len(mentions) == 1 for _, mentions in actual[: len(pii_texts)]
    )


def test_retries_collisions_and_widens_exhausted_format(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_DRAWS_PER_WIDTH", 2)
    originals = [*"0123456789", *map(str, range(10, 50))]
    phones_df = spark.createDataFrame(
        [("phone", value) for value in originals], "kind string, entity string"
    )
    assigned = dict(
        collect_tuples(
            assign_surrogates(phones_df, b"key", reserved=["777"]),
            "entity",
            "surrogate",
        )
    )
    assert sorted(assigned) == sorted(originals) and len(
        set(assigned.values()) - {*originals, "77", "777"}
    ) == len(originals)
    assert any(
        len(surrogate) == len(original) for original, surrogate in assigned.items()
    )


@pytest.mark.parametrize("key", [b"short", b"long" * 30])
def test_hmac_sha256_matches_standard_library(spark, key):
    digest = spark.range(1).select(hmac_sha256(key, F.lit("é"))).first()[0]
    assert digest == hmac.digest(key, "é".encode(), "sha256").hex()


def test_handles_edge_case_rows_and_rejects_empty_key(spark):
    non_pii_text = "Version 1.2.3.4.5 of 2024-01-31 at 12:30:45, 999.1.1.1, pi 3.14159265358979, a@b, token: unknown, a::b"
    long_text = f"{random_text(1, 50_000)} {'x' * 200_000} {'1 ' * 20_000}and "
    rows = [
        (None, "a@b.test"),
        (1, None),
        (2, ""),
        (3, non_pii_text),
        *[(4, "a@b.test")] * 2,
        (5, long_text + "a@b.test"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "replacements", "kind")
    result = replace_entities(docs, KEY)
    assert result.columns == [*docs.columns, "n_entities"]
    texts = [row["text"] for row in collect_dicts(result)]
    assert texts[0] != "a@b.test" and texts[1:] == [
        None,
        "",
        non_pii_text,
        texts[0],
        texts[0],
        long_text + texts[0],
    ]
    assert replaced(spark, []) == []
    with pytest.raises(ValueError):
        replace_entities(docs, "")
