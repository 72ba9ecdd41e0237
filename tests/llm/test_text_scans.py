"""Disguises, settings and notices that the text scans must tell apart; all people, numbers and credentials are made up."""

import random
import re

import pytest

from lodgewise.llm import licenses, personal_data, secrets


@pytest.mark.parametrize("text", [
    "Find more at example.com today", "Available at github.com/foo", "Visit us at www.shop.co.uk \u2013 now",
    "Look at main.py, then meet at 5.30 \u2014 one or two of us", "In 2024 one of 12 sites, at least 3, closed",
])
def test_site_names_in_prose_are_no_addresses(text):
    assert personal_data.personal_spans(text) == []


@pytest.mark.parametrize("text, kind", [
    ("+44 two zero eight nine 462 020", "hidden_phone"), ("4111 1111 1111 one one one one", "hidden_card"),
    ("j\u0430ne@example.com", "hidden_email"), ("\U0001D423ane@example.com", "hidden_email"),
    ("\u0664111 1111 1111 1111", "hidden_card"), ("jane dot doe at example.com", "hidden_email"),
    ("+1 (555) 010\u20139999", "hidden_phone"),
])
def test_mixed_disguises_are_found_whole(text, kind):
    assert (kind, 4, 4 + len(text)) in personal_data.personal_spans(f"ask {text}, please")


def test_plain_addresses_end_at_a_long_dash():
    assert personal_data.personal_spans("jane@example.com\u2014thanks") == [("email", 0, 16)]


def test_plain_personal_data_matches_its_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    accept = {"email": lambda found: True, "ip": lambda found: all(int(part) < 256 for part in found.split(".")),
              "phone": lambda found: 8 <= len(re.sub("[^0-9]", "", found)) <= 15}
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "@", ".", "1", "25", "+", "-", " ", "\u0430", "at", " dot ", "one "]) for _ in range(30))
        wanted = [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if accept[kind](m[0])]
        assert [span for span in personal_data.personal_spans(text) if span[0] in patterns] == wanted


@pytest.mark.parametrize("text, secret", [
    ('password = "$ecret9x!Kq"', "$ecret9x!Kq"), ('password: "<9xKq!aa>"', "<9xKq!aa>"), ("PGPASSWORD=p@ss9word", "p@ss9word"),
    ('passphrase = "correct horse 9 staple"', "correct horse 9 staple"), ('db.set("password", "hunter2!Zx9")', "hunter2!Zx9"),
    ('password = """hunter2!Zx9"""', "hunter2!Zx9"), ("<password>hunter2!Zx9</password>", "hunter2!Zx9"),
])
def test_secrets_in_any_syntax_are_masked_whole(text, secret):
    spans = secrets.secret_spans(text)
    assert secret in [text[start:end] for _, start, end in spans]
    assert secret[-4:] not in secrets.mask(text, spans)


@pytest.mark.parametrize("text", [
    'color = "Zx81kd92Lq"', 'password = "${DB_PASSWORD}"', "password: <your-password>", 'password = "{{ vault.db }}"',
    "password = $PASSWORD", 'label.set("color", "Zx81kd92Lq")', "<title>hunter2!Zx9</title>", 'password: "At least 8 characters"',
])
def test_ordinary_settings_stay(text):
    assert [span for span in secrets.secret_spans(text) if span[0] == "literal"] == []


def test_licenses_of_one_family_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software " \
          "Foundation, either version {} of the License, or (at your option) any later version."
    cases = [
        (gnu.format("Affero General Public License", 3), "AGPL-3.0"), (gnu.format("Lesser General Public License", 3), "LGPL-3.0"),
        (gnu.format("General Public License", 2), "GPL-2.0"), (gnu.format("General Public License", 3), "GPL-3.0"),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        ("subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
        ("GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991", "GPL-2.0"), ("Licensed under CC BY 9.9", None), ("", None), (None, None),
    ]
    docs = spark.createDataFrame([(i, text, "x") for i, (text, _) in enumerate(cases)], "doc_id long, text string, license string")
    found = {row.doc_id: row.licenses for row in licenses.find_licenses(docs).collect()}
    assert found == {i: [name] if name else [] for i, (_, name) in enumerate(cases)}
    assert licenses.find_licenses(docs.limit(0)).count() == 0
