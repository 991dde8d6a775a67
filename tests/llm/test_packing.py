import os

import pytest
from tokenizers import Tokenizer

from cadenza.llm import packing


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    return packing._encoding(os.path.join(folder, packing.RANKS)), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


@pytest.mark.parametrize("blank", [" ", "\n", "　", " \n"])
@pytest.mark.parametrize("around", [("", ""), ("a", "b"), ("a.", " "), ("", "é"), ("x\n", "7")])
def test_cutting_long_blanks_keeps_the_ids(encoders, monkeypatch, blank, around):
    text = around[0] + blank * 300 + around[1] + " and" + blank * 299 + "more" + blank * 250
    monkeypatch.setattr(packing, "LONG_BLANKS", packing.re.compile(packing.LONG_BLANKS.pattern.replace("65536", "200")))
    assert packing.token_ids(encoders[0], text).tolist() == encoders[1].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_two_million_blanks(encoders, blank):
    text = "start" + blank * 2_000_000 + "end"
    assert packing.token_ids(encoders[0], text).tolist() == encoders[1].encode(text, add_special_tokens=False).ids
