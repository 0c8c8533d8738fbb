"""Small synthetic train/val/test splits with a learnable signal for model training tests."""

from pathlib import Path

import numpy as np
import pandas as pd

SIGNAL_FEATURES = ("dst_port", "flow_duration", "tot_fwd_pkts", "tot_bwd_pkts")
NOISE_FEATURES = ("urg_flag_cnt", "ece_flag_cnt")
CONSTANT_FEATURE = "protocol"

CLASSES = ("Benign", "DoS one", "Probe", "Rare", "Only in test", "Never seen")
_CLASS_FLOW_COUNTS = (900, 400, 250, 10, 2, 0)
_TEST_ONLY_CLASS_INDEX = CLASSES.index("Only in test")


def _generate_flow_splits(rng: np.random.Generator) -> pd.DataFrame:
    """Generate flows where class k has a shifted mean in signal feature k.

    The data includes duplicate flows, null timestamps and extreme outliers.
    """
    label_indices = rng.permutation(np.repeat(range(len(CLASSES)), _CLASS_FLOW_COUNTS))
    flows = pd.DataFrame(
        {"label_idx": label_indices, "label": np.array(CLASSES)[label_indices]}
    )
    flows["split"] = rng.choice(
        ["train", "val", "test"], len(flows), p=[0.7, 0.15, 0.15]
    )
    for feature_idx, name in enumerate(SIGNAL_FEATURES):
        flows[name] = 10.0**feature_idx * (
            rng.normal(size=len(flows)) + 5 * (label_indices == feature_idx)
        )
    for name in NOISE_FEATURES:
        flows[name] = rng.normal(size=len(flows))
    flows[CONSTANT_FEATURE] = 6.0
    flows["timestamp_unix"] = pd.array(
        rng.integers(10**9, 2 * 10**9, len(flows)), "Int64"
    )
    flows.loc[::50, "timestamp_unix"] = None
    flows.loc[
        label_indices == _TEST_ONLY_CLASS_INDEX, ["split", SIGNAL_FEATURES[0]]
    ] = ("test", 1e30)
    flows = pd.concat([flows, flows[:20]], ignore_index=True)
    return flows.assign(flow_id=flows.index * 7 - 100)


def write_training_tables(output_dir: Path) -> None:
    """Write the flow splits, feature ranking and label mapping as Parquet files.

    The ranking includes one feature that causes data leakage and one unknown feature.
    """
    ranked_features = [
        "timestamp_unix",
        *SIGNAL_FEATURES,
        "no_such_measure",
        *NOISE_FEATURES,
        CONSTANT_FEATURE,
    ]
    tables = {
        "flow_splits": _generate_flow_splits(np.random.default_rng(3)),
        "feature_ranking": pd.DataFrame(
            {
                "feature": ranked_features,
                "importance": np.linspace(0.2, 0, len(ranked_features)),
            }
        ),
        "label_mapping": pd.DataFrame(
            {"label_idx": range(len(CLASSES)), "label_name": CLASSES}
        ),
    }
    for name, table in tables.items():
        table.to_parquet(output_dir / f"{name}.parquet", index=False)
