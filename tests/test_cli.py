"""The command line runs the key-count job end to end."""

import os

from millrace.__main__ import main
from millrace.sources.files import text_line_scan


def test_count_keys_command(spark, tmp):
    src = os.path.join(tmp, "text")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("a,1\n b,2\n\na,3\n")
    main(["count-keys", src, os.path.join(tmp, "out")])
    assert sorted(r.value for r in text_line_scan(spark, os.path.join(tmp, "out")).collect()) == ["\t1", "a\t2", "b\t1"]
