import os

import pytest

from gaugeline.llm.__main__ import commands, main
from tests.support import get_data_dir

CASES = {
    "quality": ("documents", "", "kept"),
    "boilerplate": ("documents", "--min-sites 3", "clean_text"),
    "near-duplicates": ("documents", "--max-distance 2", "text"),
    "repeats": ("documents", "--window 64", "kept_text"),
    "contamination": (
        "documents",
        "--benchmark {data}/benchmark.parquet",
        "contaminated",
    ),
    "licenses": ("documents", "", "license"),
    "personal-data": ("documents", "", "masked_text"),
    "mix": ("documents", '--weights {{"src1":1}} --share 0.1', "copy"),
    "chat": ("conversations", "", "formatted"),
    "tokens": (
        "documents",
        "--tokenizer {tokenizers}/byte_bpe_50k.json --end-id 50256",
        "coded",
    ),
}


@pytest.mark.parametrize("name", commands)
def test_each_command_writes_output(spark, tmp_path, name):
    (table, options, column), data_dir = CASES[name], get_data_dir("sf0.001")
    extra_args = options.format(
        data=data_dir, tokenizers=os.environ["TOKENIZER_DIR"]
    ).split()
    main(
        [
            name,
            "--input",
            f"{data_dir}/{table}.parquet",
            "--output",
            str(tmp_path / "out"),
            *extra_args,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).dropna(subset=column).count() > 0
