"""Batched language model inference on executors, with support for tool calls."""

import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors can run its UDFs without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a batch of prompts to replies, with None for failures. It is sent to executors, so it must be picklable.
LanguageModel = Callable[[list[str]], list[str | None]]

MAX_TOOL_CALLS = 4
TOOL_INSTRUCTION = 'To see data first, reply with only {"tool": NAME}.'

_TOOL_CALL = re.compile(r'\{\s*"tool"\s*:\s*"([^"]*)"')
_CONVERSATION_RESULT_TYPE = pa.struct(
    {
        "reply": pa.string(),
        "tool_calls": pa.list_(pa.struct({"tool": pa.string(), "result": pa.string()})),
    }
)


def run_conversation(
    model: LanguageModel | None, prompt: Column, tools: Column | None = None
) -> Column:
    """Return a struct of the final ``reply`` and the preceding ``tool_calls``, each with a ``tool`` and ``result``.

    ``tools`` maps each tool name to its result text for the row. The reply is null if there is no model, the
    reply is blank, or the model is still calling tools after ``MAX_TOOL_CALLS``.
    """
    if model is None:
        return F.struct(F.lit(None), F.array()).cast(
            from_arrow_type(_CONVERSATION_RESULT_TYPE)
        )

    def run_batch(prompts: pa.Array, tool_maps: pa.Array) -> pa.Array:
        tool_results = [dict(tool_map or ()) for tool_map in tool_maps.to_pylist()]
        return pa.array(
            _run_conversation_batch(model, prompts.to_pylist(), tool_results),
            _CONVERSATION_RESULT_TYPE,
        )

    conversation_udf = F.arrow_udf(
        run_batch, from_arrow_type(_CONVERSATION_RESULT_TYPE)
    ).asNondeterministic()
    return conversation_udf(prompt, F.lit(tools).cast("map<string, string>"))


def _run_conversation_batch(
    model: LanguageModel, prompts: list[str], tools: list[dict[str, str]]
) -> list[dict]:
    """Run all conversations one turn at a time so that every model call is batched."""
    results = [{"reply": None, "tool_calls": []} for _ in prompts]
    pending = dict(enumerate(prompts))
    while pending:
        batch, pending = pending, {}
        for (row, prompt), reply in zip(
            batch.items(), model(list(batch.values())), strict=True
        ):
            match = tools[row] and _TOOL_CALL.search(reply or "")
            tool_calls = results[row]["tool_calls"]
            if not match:
                results[row]["reply"] = (reply or "").strip() or None
            elif len(tool_calls) < MAX_TOOL_CALLS:
                tool_calls.append(
                    {
                        "tool": match[1],
                        "result": tools[row].get(match[1], "there is no such tool"),
                    }
                )
                pending[row] = "{}\nResult of {tool}: {result}".format(
                    prompt, **tool_calls[-1]
                )
    return results
