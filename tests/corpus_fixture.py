"""A small hand-made PubTator corpus (invented for the tests) and its expected cleaning."""

T = "\t"

CORPUS_BLOCKS = [
    "\n".join([
        "101|t|Insulin and the liver.",
        "101|a|Insulin lowers type 2 diabetes risk.",
        T.join(["101", "0", "7", "Insulin", "T116,T121", "C1"]),
        T.join(["101", "0", "7", "Insulin", "T116", "C1"]),
        T.join(["101", "12", "21", "the liver", "T023", "C2"]),
        T.join(["101", "23", "30", "Insulin", "T121", "C1"]),
        T.join(["101", "38", "53", "type 2 diabetes", "T047", "C3"]),
        T.join(["101", "45", "58", "diabetes risk", "T999", "-1"]),
        T.join(["101", "x", "7", "Insulin", "T116", "C1"]),
        T.join(["101", "0", "7", "Insulin", "T116"]),
    ]),
    "\n".join([
        "102|t|Fever study.",
        "102|a|Pyrexia and febrile state in TB.",
        T.join(["102", "0", "5", "Fever", "T184", "C4"]),
        T.join(["102", "6", "11", "study", "T062", "-1"]),
        T.join(["102", "13", "20", "Pyrexia", "T047", "C4"]),
        T.join(["102", "25", "38", "febrile state", "T184", "C4"]),
        T.join(["102", "42", "44", "TB", "T047", "C5"]),
    ]),
    "\n".join([
        "103|t|Stars.",
        "103|a|Nothing medical.",
        T.join(["103", "7", "11", "Noth", "T080", "-1"]),
    ]),
    "104|t|A title with no abstract line.",
]

EXPECTED_ENTITIES = {
    1: [("Insulin", "GENE_PROTEIN", 0, 7), ("liver", "ANATOMY", 16, 21), ("type 2 diabetes", "DISEASE", 38, 53)],
    2: [("Fever", "SYMPTOM", 0, 5), ("Pyrexia", "SYMPTOM", 13, 20), ("febrile state", "SYMPTOM", 25, 38)],
    3: [],
}


def blocks_df(spark, blocks=CORPUS_BLOCKS):
    rows = [(i + 1, "fixture.pubtator", b) for i, b in enumerate(blocks)]
    return spark.createDataFrame(rows, "block_id bigint, file_name string, block string")
