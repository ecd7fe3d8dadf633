"""Reference SQL (DuckDB dialect) for queries whose result SQL states exactly.

Each statement reads the tables as views named after them.
"""

from spanlens.operators import metrics
from spanlens.sources import dictionary, pubtator

ORACLE_SQL: dict[str, str] = {
    "eval_history": metrics.EVAL_HISTORY_SQL,
    "train_loss_history": metrics.TRAIN_LOSS_HISTORY_SQL,
    "best_checkpoint": metrics.BEST_CHECKPOINT_SQL,
    "decode_predictions": metrics.DECODE_PREDICTIONS_SQL,
    "token_accuracy": metrics.TOKEN_ACCURACY_SQL,
    "dictionary_load": dictionary.DICTIONARY_LOAD_SQL,
    "pubtator_documents": pubtator.PUBTATOR_DOCUMENTS_SQL,
}
