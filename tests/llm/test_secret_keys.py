"""Keys in the form NAME=key, as settings files and shell exports have them."""

from __future__ import annotations

from sightline.llm import secrets


def test_a_key_may_follow_an_equals_sign():
    # Invented credentials.
    access, key = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"
    text = f"export AWS_ACCESS_KEY_ID={access}\nexport AWS_SECRET_ACCESS_KEY={key}\nURL=https://a.example/x\n"
    found = secrets.find_spans(text)
    assert [s[0] for s in found] == ["access", "key", "endpoint"]
    assert text[found[1][1] : found[1][2]] == key
    assert secrets.find_spans(f"AWS_SECRET_ACCESS_KEY={key}") == []
