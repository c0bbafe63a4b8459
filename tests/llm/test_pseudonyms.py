import re
from datetime import date, timedelta

import pytest

from recaudo.llm.pseudonyms import iban, luhn, permuted, pseudonym, pseudonymise, replacer

from .conftest import ODD

KEY = b"key for the test"
#: Made-up values for the test, in valid formats.
VALUES = {
    "email": "ana.lopez42@mail.example.com", "secret": 'password=b7db7aa4a5fcc78305', "iban": "GB82 WEST 1234 5698 7654 32",
    "date": "1984-02-29", "ip": "42.144.35.254", "card": "4111 1111 1111 1111", "phone": "+1 (988) 555-2485", "ssn": "219-09-9999",
}


def shape(text):
    return re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_the_network_permutes_all_values(size):
    assert sorted(permuted(k, size, KEY) for k in range(size)) == list(range(size))
    even = [permuted(k, size, KEY, lambda n: n % 2 == 0) for k in range(0, size, 2)]
    assert sorted(even) == list(range(0, size, 2))


@pytest.mark.parametrize("kind", VALUES)
def test_a_value_keeps_its_format_and_its_link(kind):
    value, replace = VALUES[kind], replacer(KEY)
    new, found = replace(f"See {value}, and {value}.")
    assert found == 2 and value not in new
    first, second = new[4:-1].split(", and ")
    assert first == second == pseudonym(kind, value, KEY) != pseudonym(kind, value, b"other key")
    if kind != "ip":
        assert shape(first) == shape(value)
    assert {"card": luhn, "iban": iban}.get(kind, bool)(first)


def test_other_text_stays():
    clean = "In 2024 we sold 12,500 units (up 3.5 %); version 1.2.3 costs 99.95. Card 4111 1111 1111 1112, 2023-02-30, 300.1.1.1."
    assert replacer(KEY)(clean) == (clean, 0)
    assert replacer(KEY)("7" * 200_000) == ("7" * 200_000, 0)


@pytest.mark.parametrize("text", [
    "seasons 2019-2020 2021", "In 1990 12345678 people", "Smith (2019) 1234-1245", "rows of 250 1000 2000", "2019 300 4000",
    "The secret: butter", "token = 512", "Password:\n\nName", "password=''", "password = ***"])
def test_plain_numbers_and_words_stay(text):
    assert replacer(KEY)(text) == (text, 0)


@pytest.mark.parametrize("phone", [
    # Made-up numbers for the test.
    "212-555-0198", "(212) 555-0198", "212.555.0198", "300 5550198", "020 7946 0958", "+44 20 7946 0958", "11 4321 8765", "+12125550198"])
def test_phones_of_many_groupings_are_replaced(phone):
    new, found = replacer(KEY)(f"Call {phone} today")
    assert found == 1 and phone not in new and shape(new) == shape(f"Call {phone} today")


#: Made-up values for the test, each in brackets, with other digits around them.
CROWDED = ["[4111 1111 1111 1111] 12/27", "[4111-1111-1111-1111]-123", "[4111111111111111] 123", "[3782 822463 10005] 1227 1234", "77 [4111 1111 1111 1111]", "2024 [4111 1111 1111 1111]",
           "[212 555 0198] 10001", "12345 [2024-01-15]", "[219-09-9999] 12346", "[ES91 2100 0418 4502 0005 1332] 2024", "[GB82 WEST 1234 5698 7654 32] BIC"]


@pytest.mark.parametrize("text", CROWDED)
def test_a_value_is_found_next_to_other_digits(text):
    before, value, after = re.split(r"[\[\]]", text)
    new, found = replacer(KEY)(before + value + after)
    assert found == 1 and new.startswith(before) and new.endswith(after)
    assert value != new[len(before):len(new) - len(after)] and shape(new) == shape(before + value + after)


@pytest.mark.parametrize("text", [
    # Made-up secrets for the test.
    "password: [hunter2] end", "passwd = '[x 4u]' end", "api_key=[k3Yz9] end", "token: [ab12x9] end", "password: [dragon]",
    "token = [eyJhbGciOiJI.eyJzdWIiOiIx.SflKxwRJSMeK] end", "password: [p4$s!w0rd#with.signs] end", "password='[two words, 1 dot.]' end",
    "password=[it's1longer2word] end", "(secret: \"[abc\\\"defghijk]\")", "'api_key=[b7db7aa4.5fcc7830]', end", f"api_key=[{'k3Yz' * 175}] end",
    f"api_key=[{'Ab9' * 40_000}]"])
def test_a_secret_is_replaced_to_its_end(text):
    before, value, after = re.split(r"[\[\]]", text)
    new, found = replacer(KEY)(before + value + after)
    assert found == 1 and new.startswith(before) and new.endswith(after) and shape(new) == shape(before + value + after)
    changed = new[len(before):len(new) - len(after)]
    plain = [k for k, c in enumerate(value) if c.isalnum()]
    assert sum(changed[k] == value[k] for k in plain) < len(plain) / 3
    assert all(changed[k:k + 12] != value[k:k + 12] for k in range(len(value) - 11))


def test_dates_keep_their_order_and_stay_apart():
    days = [date(1984, 1, 1) + timedelta(k) for k in range(366)]
    texts = {d.strftime(form) for d in days for form in ("%d/%m/%Y", "%m/%d/%Y")}
    new = {text: pseudonym("date", text, KEY) for text in texts}
    assert len(set(new.values())) == len(texts)
    for text, other in new.items():
        month_first = int(text[3:5]) > 12
        assert date(int(other[6:]), *map(int, (other[:2], other[3:5]) if month_first else (other[3:5], other[:2])))
        assert (int(other[3:5]) > 12) == month_first
    assert replacer(KEY)("12/25/1984")[1] == 1 and replacer(KEY)("13/25/1984")[1] == 0


def test_odd_rows_and_clashing_columns(docs_of):
    docs = docs_of([*ODD, (11, VALUES["email"])]).withColumnRenamed("lang", "new")
    found = pseudonymise(docs, KEY, count="replaced")
    assert found.columns == [*docs.columns, "replaced"]
    assert sorted((str(r.text) for r in found.filter("replaced = 0").collect())) == sorted(str(t) for _, t in ODD)
    assert pseudonymise(docs.limit(0), KEY).count() == 0
