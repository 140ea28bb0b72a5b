"""Column names of the network exports and of the tables derived from them."""

SUBSCRIBER = "sk_id"
CELL = "cell_lac_id"
LABEL = "csi"
MONTH = "snap_date_month"
CONTACT_DAY = "contact_date_day"
SCORE = "predicted_csi"

# Constant across all rows for a subscriber.
SURVEY_COLUMNS = (LABEL, CONTACT_DAY)

SPLIT = "split"
TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

# Categorical columns of a subscriber snapshot, in export order.
CATEGORICAL_COLUMNS = (
    "base_type",
    "act",
    "arpu_group",
    "device_type_id",
    "internet_type_id",
    "com_cat_1",
    "com_cat_2",
    "com_cat_3",
    "com_cat_7",
    "com_cat_25",
    "com_cat_26",
    "com_cat_34",
)

# Measures of a subscriber snapshot, in export order.
CHARGES = ("itc", "vas", "rent_channel", "roam")
MONETARY_MEASURES = ("revenue", *CHARGES, "cost")
SNAPSHOT_MEASURES = (
    *MONETARY_MEASURES,
    "com_cat_8",
    "com_cat_17",
    "com_cat_18",
    "com_cat_19",
    "com_cat_20",
    "com_cat_21",
    "com_cat_22",
    "com_cat_23",
    "com_cat_24",
    "com_cat_27",
    "com_cat_28",
    "com_cat_29",
    "com_cat_30",
    "com_cat_31",
    "com_cat_32",
    "com_cat_33",
)

# An index from 0 to 1 that correlates with dissatisfaction; used as the no-model baseline.
BASELINE_SCORE = "com_cat_30"

USAGE_MEASURES = ("sum_minutes", "sum_data_mb", "sum_data_min")

VOICE_MINUTES = "voice_dur_min"
DATA_VOLUME = "data_vol_mb"
SESSION_MEASURES = (VOICE_MINUTES, DATA_VOLUME)
SESSION_MONTH = "start_time_month"
SESSION_DAY = "start_time_day"

REPORT_MONTH = "t_date_month"
REPORT_DAY = "t_date_day"

# KPIs of a daily cell report, in export order.
DAILY_KPIS = (
    "cell_availability_2g",
    "cell_availability_3g",
    "cell_availability_4g",
    "cssr_2g",
    "cssr_3g",
    "pssr_2g",
    "pssr_3g",
    "pssr_lte",
    "erab_ps_blocking_rate_lte",
    "erab_ps_blocking_rate_plmn_lte",
    "erab_ps_drop_rate_lte",
    "rab_cs_blocking_rate_3g",
    "rab_cs_drop_rate_3g",
    "rab_ps_blocking_rate_3g",
    "rab_ps_drop_rate_3g",
    "rrc_blocking_rate_3g",
    "rrc_blocking_rate_lte",
    "tbf_drop_rate_2g",
    "tch_drop_rate_2g",
    "part_cqi_qpsk_lte",
    "part_mcs_qpsk_lte",
    "rbu_avail_dl",
    "rbu_avail_ul",
    "rbu_other_dl",
    "rbu_other_ul",
    "rbu_own_dl",
    "rbu_own_ul",
    "sho_factor",
    "util_ce_dl_3g",
    "ul_volume_lte",
    "dl_volume_lte",
    "total_dl_volume_3g",
    "total_ul_volume_3g",
    "hspdsch_code_util_3g",
    "nodeb_cnbap_load_hardware",
    "proc_load_3g",
    "rbu_avail_dl_lte",
    "rtwp_3g",
    "util_brd_cpu_3g",
    "util_ce_hw_dl_3g",
    "util_ce_ul_3g",
    "util_subunits_3g",
)

# Each composite KPI maps to the daily KPIs that it sums.
SERVICE_SCORES = {
    "cell_availability_2g_sum": ("cell_availability_2g", "cssr_2g", "pssr_2g"),
    "cell_availability_3g_sum": ("cell_availability_3g", "cssr_3g", "pssr_3g"),
    "cell_availability_4g_sum": ("cell_availability_4g", "pssr_lte"),
}
FAILURE_RATES = {
    "drop_rate_2g_sum": ("tbf_drop_rate_2g", "tch_drop_rate_2g"),
    "blocking_rate_3g_sum": (
        "rab_cs_blocking_rate_3g",
        "rab_cs_drop_rate_3g",
        "rab_ps_blocking_rate_3g",
        "rab_ps_drop_rate_3g",
        "rrc_blocking_rate_3g",
    ),
    "blocking_rate_lte_sum": (
        "erab_ps_blocking_rate_lte",
        "erab_ps_blocking_rate_plmn_lte",
        "erab_ps_drop_rate_lte",
        "rrc_blocking_rate_lte",
    ),
}
TRAFFIC_TOTALS = {
    "part_cqi_lte": ("part_cqi_qpsk_lte", "part_mcs_qpsk_lte"),
    "rbu_avail": ("rbu_avail_dl", "rbu_avail_ul"),
    "rbu_other_lte": ("rbu_other_dl", "rbu_other_ul"),
    "rbu_own_lte": ("rbu_own_dl", "rbu_own_ul"),
    "volume_lte": ("dl_volume_lte", "ul_volume_lte"),
    "volume_3g": ("total_dl_volume_3g", "total_ul_volume_3g"),
}
COMPOSITE_KPIS = (*SERVICE_SCORES, *FAILURE_RATES, *TRAFFIC_TOTALS)
PASSTHROUGH_KPIS = ("sho_factor", "util_ce_dl_3g")
MONTHLY_KPIS = (*COMPOSITE_KPIS, *PASSTHROUGH_KPIS)

DERIVED_FEATURES = ("bad_internet", "data_speed", "costs")
