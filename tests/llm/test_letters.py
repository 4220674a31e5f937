"""Which texts hold a letter. All texts are made up for the test."""

from eligo.llm.language import has_letter


def test_numbers_of_any_kind_are_no_letters():
    assert not any(map(has_letter, ["", "½ ²", "12_3 ٣", "— …", "Ⅷ"]))
    assert all(map(has_letter, ["½ a", "é", "漢", "1x"]))
