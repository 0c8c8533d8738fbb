"""Column names and formats shared by all flow tables.

A flow has a unique ``flow_id``, a start ``flow_time``, a class ``label`` and numeric measures.
Stored tables have one column per measure. Operators exchange measures as a single array column,
``measures``, so that query plans do not grow with the number of columns.
"""

from pyspark.sql import DataFrame

# The measures of a standard capture, in column order.
MEASURES = tuple("""
    dst_port protocol flow_duration
    tot_fwd_pkts tot_bwd_pkts totlen_fwd_pkts totlen_bwd_pkts
    fwd_pkt_len_max fwd_pkt_len_min fwd_pkt_len_mean fwd_pkt_len_std
    bwd_pkt_len_max bwd_pkt_len_min bwd_pkt_len_mean bwd_pkt_len_std
    flow_byts_s flow_pkts_s
    flow_iat_mean flow_iat_std flow_iat_max flow_iat_min
    fwd_iat_tot fwd_iat_mean fwd_iat_std fwd_iat_max fwd_iat_min
    bwd_iat_tot bwd_iat_mean bwd_iat_std bwd_iat_max bwd_iat_min
    fwd_psh_flags bwd_psh_flags fwd_urg_flags bwd_urg_flags
    fwd_header_len bwd_header_len fwd_pkts_s bwd_pkts_s
    pkt_len_min pkt_len_max pkt_len_mean pkt_len_std pkt_len_var
    fin_flag_cnt syn_flag_cnt rst_flag_cnt psh_flag_cnt
    ack_flag_cnt urg_flag_cnt cwr_flag_cnt ece_flag_cnt
    down_up_ratio pkt_size_avg fwd_seg_size_avg bwd_seg_size_avg
    fwd_byts_b_avg fwd_pkts_b_avg fwd_blk_rate_avg
    bwd_byts_b_avg bwd_pkts_b_avg bwd_blk_rate_avg
    subflow_fwd_pkts subflow_fwd_byts subflow_bwd_pkts subflow_bwd_byts
    init_fwd_win_byts init_bwd_win_byts fwd_act_data_pkts fwd_seg_size_min
    active_mean active_std active_max active_min
    idle_mean idle_std idle_max idle_min
    """.split())

SPLITS = ("train", "val", "test")

BENIGN_LABEL = "Benign"
HEADER_LABEL = "Label"
UNKNOWN_LABEL = "Unknown"

# Class indices in the standard label mapping for benign traffic and DoS/DDoS flood attacks.
BENIGN_CLASS = 0
FLOOD_CLASSES = (1, 2, 3, 8, 9, 10, 11)

FLOW_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"

# Attacks occur on only a few days, so using the timestamp as a feature causes target leakage.
LEAKY_FEATURES = ("timestamp_unix",)

# Composite key identifying a single batch write. A replayed batch has multiple writes.
WRITE_KEYS = ("batch_id", "detection_time")

_NON_FEATURE_COLUMNS = (
    "flow_id",
    "source_file",
    "split",
    "flow_time",
    "label",
    "label_idx",
)


def feature_columns(flows: DataFrame) -> list[str]:
    """Return feature column names in schema order, excluding keys, labels and ``flow_time``."""
    return [name for name in flows.columns if name not in _NON_FEATURE_COLUMNS]


def measure_columns(flows: DataFrame) -> list[str]:
    """Return the standard measure columns present in ``flows``, in schema order."""
    return [name for name in flows.columns if name in MEASURES]
