"""Reference SQL (DuckDB dialect) stating what the report datasets return.

Each constant is one statement over views named like the input tables, for
the default parameters (``as_of`` 2026-11-11, first month 2026-06, group
GROUPA). They are written the direct way — per-month ranges as range joins,
distinct counts with ``COUNT(DISTINCT)`` — and serve as independent checks of
the Spark jobs, which compute the same results with broadcast equi joins and
staged aggregation.

Engine differences are bridged explicitly: DuckDB's weekday starts at Sunday
= 0, its ``sum`` of BIGINT is HUGEINT, rounding of doubles goes through the
shortest decimal form as Spark does, and hours are rounded in integer
arithmetic.
"""

from __future__ import annotations

from fleetpulse.config import PEAK_SCHEDULE

AS_OF = "2026-11-11"
FIRST_MONTH = "2026-06-01"
WS = r"[\s\x{0B}\p{Z}\x{FEFF}]"
TRIP_PATTERN = r'"total_trip_price":\s*([0-9.]+)'


def hours_sql(x: str) -> str:
    """Summed minutes to hours, half away from zero at one decimal."""
    return f"(CAST(sign({x}) * ((abs({x}) + 3) // 6) AS DOUBLE) / 10)"


def round_sql(x: str, n: int) -> str:
    """Half-up rounding of a double's shortest decimal form."""
    return f"CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12)), {n}) AS DOUBLE)"


def json_number_sql(x: str, path: str) -> str:
    return f"(CASE WHEN json_valid({x}) THEN TRY_CAST(json_extract_string({x}, '{path}') AS DOUBLE) END)"


def trip_total_sql(x: str) -> str:
    lst = f"list_transform(regexp_extract_all({x}, '{TRIP_PATTERN}', 1), lambda s: TRY_CAST(s AS DECIMAL(38,10)))"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN len({lst}) = 0 THEN 0.0 "
        f"WHEN list_count({lst}) < len({lst}) THEN NULL ELSE CAST(list_sum({lst}) AS DOUBLE) END)"
    )


def peak_sql(ts: str) -> str:
    """The peak schedule as a predicate (Spark weekday = DuckDB weekday + 1)."""
    parts = []
    for day, ranges in sorted(PEAK_SCHEDULE.items()):
        hrs = " OR ".join(f"hour({ts}) BETWEEN {a} AND {b}" for a, b in ranges)
        parts.append(f"(dayofweek({ts}) + 1 = {day} AND ({hrs}))")
    return "(" + " OR ".join(parts) + ")"


CXL = (
    "client_cancelled_after_accepted_tries + client_cancelled_after_arrived_tries + "
    "client_cancelled_after_pickup_tries + client_noshows_tries + payment_booking_fails_tries"
)

_CTE: dict[str, str] = {}

_CTE["months_all"] = f"""months_all AS (
  SELECT strftime(m, '%Y-%m') AS ym, CAST(m AS DATE) AS month_s, CAST(last_day(m) AS DATE) AS month_e,
         CAST(m - INTERVAL 1 MONTH AS DATE) AS prev_s, CAST(m - INTERVAL 1 DAY AS DATE) AS prev_e
  FROM generate_series(DATE '{FIRST_MONTH}', CAST(date_trunc('month', DATE '{AS_OF}') AS DATE), INTERVAL 1 MONTH) g(m))"""

_CTE["weeks"] = f"""weeks AS (
  SELECT ym, CAST(w AS DATE) AS wk, CAST(w + INTERVAL 6 DAY AS DATE) AS wk_end
  FROM months_all, generate_series(CAST(date_trunc('week', month_s) AS DATE), month_e, INTERVAL 7 DAY) g(w)
  WHERE CAST(w + INTERVAL 6 DAY AS DATE) BETWEEN month_s AND month_e AND CAST(w + INTERVAL 6 DAY AS DATE) < DATE '{AS_OF}')"""

_CTE["months"] = """months AS (
  SELECT m.*, s.span_s, s.span_e, CAST(s.span_s - INTERVAL 7 DAY AS DATE) AS pre_s, s.n_weeks
  FROM months_all m JOIN (SELECT ym, min(wk) span_s, max(wk_end) span_e, count(*) n_weeks FROM weeks GROUP BY ym) s USING (ym))"""

_CTE["report_weeks"] = """report_weeks AS (
  SELECT ym, wk FROM weeks UNION ALL SELECT ym, pre_s AS wk FROM months)"""

_CTE["fleets"] = rf"""roster_q AS (
  SELECT line_no, raw_name, raw_group, regexp_replace(raw_id, '\A{WS}+|{WS}+\z', '', 'g') AS id_text FROM roster_raw),
fleets AS (
  SELECT TRY_CAST(id_text AS BIGINT) AS company_id,
         arg_max(COALESCE(NULLIF(regexp_replace(regexp_replace(COALESCE(raw_name, ''),
             '(?i)\A(OLD{WS}+\+?)?Madrid{WS}*Fleet{WS}*', ''), '\A{WS}+|{WS}+\z', '', 'g'), ''), '#' || id_text), line_no) AS fleet_name
  FROM roster_q
  WHERE raw_group IS NOT NULL AND regexp_matches(id_text, '\A[0-9]+\z')
    AND upper(regexp_replace(raw_group, '{WS}+', '', 'g')) = 'GROUPA' AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
  GROUP BY 1)"""

_CTE["cw_sums"] = f"""cw_sums AS (
  SELECT driver_car_id AS id, company_id AS cid, CAST(date_trunc('week', created_date_local) AS DATE) AS wk,
         sum(has_order + waiting_orders) AS om, sum(has_order) AS bm, sum(gmv_eur) AS gmv,
         sum(finished_rides) AS rides, sum(accepted_orders_tries) AS acc, sum({CXL}) AS cxl
  FROM activity WHERE company_id IN (SELECT company_id FROM fleets) AND driver_car_id > 0
  GROUP BY 1, 2, 3)"""

_CTE["cw"] = f"""cw AS (
  SELECT rw.ym, s.id, s.cid, s.wk, c.reg_number AS reg, {hours_sql('s.om')} AS oh, {hours_sql('s.bm')} AS busy,
         CAST(s.gmv AS DECIMAL(28,2)) AS gmv, CAST(s.rides AS BIGINT) AS rides, CAST(s.acc AS BIGINT) AS acc,
         CAST(s.cxl AS BIGINT) AS cxl
  FROM cw_sums s JOIN report_weeks rw ON rw.wk = s.wk LEFT JOIN car c ON c.id = s.id)"""

_CTE["pk_sums"] = f"""pk_sums AS (
  SELECT driver_car_id AS id, CAST(date_trunc('week', created_hour_local) AS DATE) AS wk,
         sum(CASE WHEN {peak_sql('created_hour_local')} THEN has_order + waiting_orders ELSE 0 END) AS pm
  FROM activity_hourly WHERE company_id IN (SELECT company_id FROM fleets) AND driver_car_id > 0
  GROUP BY 1, 2)"""

_CTE["pk"] = f"""pk AS (
  SELECT rw.ym, s.id, s.wk, {hours_sql('s.pm')} AS peak FROM pk_sums s JOIN report_weeks rw ON rw.wk = s.wk)"""

_CTE["cm"] = f"""cm AS (
  SELECT m.ym, s.id, s.cid, c.reg_number AS reg, {hours_sql('s.om')} AS oh, {hours_sql('s.bm')} AS busy,
         CAST(s.gmv AS DECIMAL(28,2)) AS gmv, CAST(s.rides AS BIGINT) AS rides
  FROM (SELECT driver_car_id AS id, company_id AS cid, CAST(date_trunc('month', created_date_local) AS DATE) AS month_s,
               sum(has_order + waiting_orders) om, sum(has_order) bm, sum(gmv_eur) gmv, sum(finished_rides) rides
        FROM activity WHERE company_id IN (SELECT company_id FROM fleets) AND driver_car_id > 0 GROUP BY 1, 2, 3) s
  JOIN months m ON m.month_s = s.month_s LEFT JOIN car c ON c.id = s.id)"""

_CTE["dm"] = f"""dm_part AS (
  SELECT driver_id AS id, company_id AS cid, CAST(date_trunc('month', created_date_local) AS DATE) AS month_s,
         sum(has_order + waiting_orders) om, sum(has_order) bm, sum(gmv_eur) gmv, sum(finished_rides) rides,
         sum(accepted_orders_tries) acc, sum({CXL}) cxl
  FROM activity WHERE company_id IN (SELECT company_id FROM fleets) GROUP BY 1, 2, 3),
dnames AS (
  SELECT target_id, company_id, max(COALESCE(NULLIF(trim(concat_ws(' ', first_name, last_name), ' '), ''), display_name)) AS name
  FROM driver GROUP BY 1, 2),
dm AS (
  SELECT m.ym, p.id, max(n.name) AS name, max(p.cid) AS cid, CAST(sum(p.gmv) AS DECIMAL(28,2)) AS gmv,
         {hours_sql('sum(p.om)')} AS oh, {hours_sql('sum(p.bm)')} AS busy, CAST(sum(p.rides) AS BIGINT) AS rides,
         CAST(sum(p.acc) AS BIGINT) AS acc, CAST(sum(p.cxl) AS BIGINT) AS cxl
  FROM dm_part p JOIN months m ON m.month_s = p.month_s
  LEFT JOIN dnames n ON n.target_id = p.id AND n.company_id = p.cid
  GROUP BY m.ym, p.id)"""

_CTE["dp"] = f"""dp AS (
  SELECT m.ym, s.id, {hours_sql('s.pm')} AS peak
  FROM (SELECT driver_id AS id, CAST(date_trunc('month', created_hour_local) AS DATE) AS month_s,
               sum(CASE WHEN {peak_sql('created_hour_local')} THEN has_order + waiting_orders ELSE 0 END) AS pm
        FROM activity_hourly WHERE company_id IN (SELECT company_id FROM fleets) GROUP BY 1, 2) s
  JOIN months m ON m.month_s = s.month_s)"""

_CTE["pa"] = f"""pa AS (
  SELECT m.ym, CAST(t.gmv AS DECIMAL(28,2)) AS gmv, {hours_sql('t.om')} AS oh, {hours_sql('t.bm')} AS busy,
         CAST(t.rides AS BIGINT) AS rides, CAST(COALESCE(t.active, 0) AS BIGINT) AS active
  FROM months m LEFT JOIN (
    SELECT CAST(date_trunc('month', created_date_local) AS DATE) AS month_s, sum(gmv_eur) gmv,
           sum(has_order + waiting_orders) om, sum(has_order) bm, sum(finished_rides) rides,
           count(DISTINCT CASE WHEN finished_rides > 0 THEN driver_car_id END) active
    FROM activity WHERE company_id IN (SELECT company_id FROM fleets) AND driver_car_id > 0 GROUP BY 1) t
  ON t.month_s = m.prev_s)"""

_CTE["be"] = """be AS (
  SELECT m.ym, e.id, e.target_id, e.campaign_id, e.start, c.reg_number, c.company_id AS car_company
  FROM enrollment e
  JOIN campaign cp ON cp.id = e.campaign_id AND contains(cp.name, 'CarBranding')
  JOIN car c ON c.id = e.target_id AND c.company_id IN (SELECT company_id FROM fleets)
  JOIN months m ON e.start >= CAST(m.pre_s - INTERVAL 1 DAY AS TIMESTAMP) AND e.start < CAST(m.span_e AS TIMESTAMP)
  WHERE e.target_type = 'car')"""

_PAYABLE = "b.id IS NOT NULL AND (b.state IS NULL OR b.state NOT IN ('cancelled', 'failed'))"

_CTE["calc"] = f"""calc AS (
  SELECT be.ym, be.target_id AS id, CAST(timezone('Europe/Madrid', timezone('UTC', be.start)) AS DATE) AS wk, k.condition_id,
         max(be.reg_number) AS c_reg, max(be.car_company) AS c_cid,
         max(CASE WHEN {_PAYABLE} THEN {json_number_sql('b.earning', '$.amount')} END) AS amt,
         max(CASE WHEN {_PAYABLE} THEN {json_number_sql('cond.bonus', '$.value.bonus.percentage')} END) AS pct,
         max({json_number_sql('k.calculation_state', '$.online_hours')}) AS c_oh,
         max({json_number_sql('k.calculation_state', '$.online_hours_during_peak_hours')}) AS c_ph,
         max({json_number_sql('k.calculation_state', '$.acceptance_rate')}) AS c_ar,
         max({trip_total_sql('k.calculation_state')}) AS c_gmv
  FROM be JOIN calculation k ON k.period_enrollment_id = be.id
  LEFT JOIN bonus_condition cond ON cond.id = k.condition_id
  LEFT JOIN bonus b ON b.id = k.bonus_id
  GROUP BY 1, 2, 3, 4)"""

_CTE["camp"] = f"""camp AS (
  SELECT ym, id, wk, max(c_reg) AS reg, max(c_cid) AS cid,
         CAST(round(sum(CAST(CAST(COALESCE(amt, 0) AS VARCHAR) AS DECIMAL(30,10))), 2) AS DOUBLE) AS brand_amt,
         CAST(round(sum(CAST(CAST(COALESCE(pct, 0) AS VARCHAR) AS DECIMAL(30,10))), 1) AS DOUBLE) AS brand_pct,
         {round_sql('max(c_oh)', 1)} AS c_oh, {round_sql('max(c_ph)', 1)} AS c_ph,
         {round_sql('max(c_ar) * 100', 0)} AS c_ar, {round_sql('max(c_gmv)', 2)} AS c_gmv
  FROM calc GROUP BY 1, 2, 3)"""

_CTE["scorecard"] = f"""cwm AS (
  SELECT w.ym, s.id, s.wk, {hours_sql('sum(s.om)')} AS a_oh, CAST(sum(s.gmv) AS DOUBLE) AS a_gmv, max(s.cid) AS a_cid
  FROM cw_sums s JOIN weeks w ON w.wk = s.wk GROUP BY 1, 2, 3),
pkm AS (SELECT w.ym, s.id, s.wk, {hours_sql('s.pm')} AS peak FROM pk_sums s JOIN weeks w ON w.wk = s.wk),
cmp AS (SELECT c.* FROM camp c WHERE EXISTS (SELECT 1 FROM weeks w WHERE w.ym = c.ym AND w.wk = c.wk)),
score_keys AS (SELECT ym, id, wk FROM cwm UNION SELECT ym, id, wk FROM pkm UNION SELECT ym, id, wk FROM cmp),
metrics AS (
  SELECT k.ym, k.id, k.wk, COALESCE(cmp.cid, cwm.a_cid) AS cid, COALESCE(cmp.c_oh, cwm.a_oh) AS oh,
         COALESCE(cmp.c_ph, pkm.peak) AS ph, cmp.c_ar AS ar, COALESCE(cmp.c_gmv, cwm.a_gmv) AS gmv,
         COALESCE(cmp.brand_amt, 0.0) AS brand_amt, COALESCE(cmp.brand_pct, 0.0) AS brand_pct
  FROM score_keys k
  LEFT JOIN cwm ON cwm.ym = k.ym AND cwm.id = k.id AND cwm.wk = k.wk
  LEFT JOIN pkm ON pkm.ym = k.ym AND pkm.id = k.id AND pkm.wk = k.wk
  LEFT JOIN cmp ON cmp.ym = k.ym AND cmp.id = k.id AND cmp.wk = k.wk),
tiered AS (
  SELECT *, CASE WHEN oh >= 35 AND ph >= 25 AND ar >= 85 THEN 'N2' WHEN oh >= 25 AND ph >= 15 AND ar >= 85 THEN 'N1' END AS tier
  FROM metrics),
scorecard AS (
  SELECT ym, id, wk, cid, oh, ph, ar, gmv, brand_amt, brand_pct, tier, brand_pct IN (0, 6, 8) AS branding_ok,
         CAST(CASE WHEN tier IS NULL OR gmv IS NULL THEN 0
                   ELSE greatest(0, round(CASE tier WHEN 'N2' THEN 0.15 ELSE 0.12 END * CAST(gmv AS DECIMAL(20,2))
                                          - CAST(brand_amt AS DECIMAL(20,2)), 2)) END AS DECIMAL(20,2)) AS fleet_bonus
  FROM tiered)"""

_DEPS = {
    "months_all": [],
    "weeks": ["months_all"],
    "months": ["weeks"],
    "report_weeks": ["months"],
    "fleets": [],
    "cw_sums": ["fleets"],
    "cw": ["cw_sums", "report_weeks"],
    "pk_sums": ["fleets"],
    "pk": ["pk_sums", "report_weeks"],
    "cm": ["fleets", "months"],
    "dm": ["fleets", "months"],
    "dp": ["fleets", "months"],
    "pa": ["fleets", "months"],
    "be": ["fleets", "months"],
    "calc": ["be"],
    "camp": ["calc"],
    "scorecard": ["cw_sums", "pk_sums", "camp", "weeks"],
}


def with_ctes(*names: str) -> str:
    """``WITH`` clause holding the named fragments and what they depend on, in order."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _DEPS[n]:
            visit(d)
        if n not in order:
            order.append(n)

    for n in names:
        visit(n)
    return "WITH " + ",\n".join(_CTE[n] for n in order) + "\n"


FLEET_ROSTER_SQL = with_ctes("fleets") + "SELECT company_id, fleet_name FROM fleets"
CAR_WEEK_ACTIVITY_SQL = with_ctes("cw") + "SELECT * FROM cw"
CAR_WEEK_PEAK_SQL = with_ctes("pk") + "SELECT * FROM pk"
CAR_MONTH_ACTIVITY_SQL = with_ctes("cm") + "SELECT * FROM cm"
DRIVER_MONTH_ACTIVITY_SQL = with_ctes("dm") + "SELECT * FROM dm"
DRIVER_MONTH_PEAK_SQL = with_ctes("dp") + "SELECT * FROM dp"
PREVIOUS_MONTH_TOTALS_SQL = with_ctes("pa") + "SELECT * FROM pa"
BRANDING_ENROLLMENTS_SQL = with_ctes("be") + "SELECT ym, id, target_id, campaign_id, start FROM be"
CAMPAIGN_CONDITIONS_SQL = with_ctes("calc") + "SELECT * FROM calc"
CAMPAIGN_CAR_WEEK_SQL = with_ctes("camp") + "SELECT * FROM camp"
AGREEMENT_SCORECARD_SQL = with_ctes("scorecard") + "SELECT * FROM scorecard"
FLEET_WEEK_BONUS_SQL = with_ctes("scorecard") + """SELECT ym, cid, wk, count(*) AS cars,
  count(*) FILTER (WHERE tier = 'N2') AS n2, count(*) FILTER (WHERE tier = 'N1') AS n1,
  count(*) FILTER (WHERE tier IS NULL) AS untiered, CAST(sum(fleet_bonus) AS DECIMAL(30,2)) AS bonus,
  """ + round_sql("sum(brand_amt)", 2) + """ AS branding, count(*) FILTER (WHERE NOT branding_ok) AS flagged
FROM scorecard GROUP BY 1, 2, 3"""
FRESHNESS_GATE_SQL = with_ctes("cw", "camp") + """, last_week AS (SELECT ym, wk FROM weeks ORDER BY ym DESC, wk DESC LIMIT 1)
SELECT l.ym, l.wk,
  EXISTS (SELECT 1 FROM cw WHERE cw.ym = l.ym AND cw.wk = l.wk) AS ok_activity,
  EXISTS (SELECT 1 FROM camp WHERE camp.ym = l.ym AND camp.wk = l.wk) AS ok_campaign,
  (EXISTS (SELECT 1 FROM cw WHERE cw.ym = l.ym AND cw.wk = l.wk) AND EXISTS (SELECT 1 FROM camp WHERE camp.ym = l.ym AND camp.wk = l.wk)) AS ready
FROM last_week l"""
REPORT_COVERAGE_SQL = with_ctes("cw", "pk", "camp", "cm", "dm", "dp") + """SELECT m.ym,
  (SELECT count(*) FROM fleets) AS n_fleets, CAST(m.n_weeks AS BIGINT) AS n_weeks,
  (SELECT count(*) FROM cw WHERE cw.ym = m.ym) AS n_cw, (SELECT count(*) FROM pk WHERE pk.ym = m.ym) AS n_pk,
  (SELECT count(*) FROM camp WHERE camp.ym = m.ym) AS n_camp, (SELECT count(*) FROM cm WHERE cm.ym = m.ym) AS n_cm,
  (SELECT count(*) FROM dm WHERE dm.ym = m.ym) AS n_dm, (SELECT count(*) FROM dp WHERE dp.ym = m.ym) AS n_dp
FROM months m"""

CAMPAIGN_METRICS_SQL = f"""SELECT id, {json_number_sql('calculation_state', '$.online_hours')} AS c_oh,
  {json_number_sql('calculation_state', '$.online_hours_during_peak_hours')} AS c_ph,
  {json_number_sql('calculation_state', '$.acceptance_rate')} AS c_ar FROM calculation"""
TRIP_PRICE_TOTAL_SQL = f"SELECT id, {trip_total_sql('calculation_state')} AS c_gmv FROM calculation"
PAYABLE_BONUS_SQL = f"""SELECT k.id, ({_PAYABLE}) AS payable,
  CASE WHEN {_PAYABLE} THEN {json_number_sql('b.earning', '$.amount')} END AS amt,
  CASE WHEN {_PAYABLE} THEN {json_number_sql('cond.bonus', '$.value.bonus.percentage')} END AS pct
FROM calculation k LEFT JOIN bonus b ON b.id = k.bonus_id LEFT JOIN bonus_condition cond ON cond.id = k.condition_id"""
PEAK_HOUR_FLAGS_SQL = f"""SELECT driver_id, driver_car_id, company_id, created_hour_local, has_order + waiting_orders AS online,
  {peak_sql('created_hour_local')} AS is_peak FROM activity_hourly"""
ENROLLMENT_LOCAL_WEEK_SQL = """SELECT id, timezone('Europe/Madrid', timezone('UTC', start)) AS start_local,
  CAST(timezone('Europe/Madrid', timezone('UTC', start)) AS DATE) AS wk,
  isodow(CAST(timezone('Europe/Madrid', timezone('UTC', start)) AS DATE)) = 1 AS on_monday FROM enrollment"""
DRIVER_DISPLAY_NAMES_SQL = """SELECT target_id, company_id,
  COALESCE(NULLIF(trim(concat_ws(' ', first_name, last_name), ' '), ''), display_name) AS name FROM driver"""
ACTIVE_CARS_MONTH_SQL = with_ctes("fleets") + """SELECT strftime(created_date_local, '%Y-%m') AS ym, company_id AS cid,
  count(DISTINCT CASE WHEN finished_rides > 0 THEN driver_car_id END) AS active, count(DISTINCT driver_car_id) AS cars
FROM activity WHERE company_id IN (SELECT company_id FROM fleets) AND driver_car_id > 0 GROUP BY 1, 2"""
ROSTER_FLEET_ACTIVITY_SQL = with_ctes("fleets") + """SELECT a.driver_id, a.driver_car_id, a.company_id, a.created_date_local,
  f.fleet_name, CASE WHEN a.driver_car_id > 0 THEN c.reg_number END AS reg
FROM activity a JOIN fleets f ON f.company_id = a.company_id LEFT JOIN car c ON c.id = a.driver_car_id"""

REFERENCE_SQL: dict[str, str] = {
    "fleet_roster_load": FLEET_ROSTER_SQL,
    "car_week_activity": CAR_WEEK_ACTIVITY_SQL,
    "car_week_peak": CAR_WEEK_PEAK_SQL,
    "car_month_activity": CAR_MONTH_ACTIVITY_SQL,
    "driver_month_activity": DRIVER_MONTH_ACTIVITY_SQL,
    "driver_month_peak": DRIVER_MONTH_PEAK_SQL,
    "previous_month_totals": PREVIOUS_MONTH_TOTALS_SQL,
    "branding_enrollments": BRANDING_ENROLLMENTS_SQL,
    "campaign_conditions": CAMPAIGN_CONDITIONS_SQL,
    "campaign_car_week": CAMPAIGN_CAR_WEEK_SQL,
    "agreement_scorecard": AGREEMENT_SCORECARD_SQL,
    "fleet_week_bonus": FLEET_WEEK_BONUS_SQL,
    "freshness_gate": FRESHNESS_GATE_SQL,
    "report_coverage": REPORT_COVERAGE_SQL,
    "campaign_metrics_extract": CAMPAIGN_METRICS_SQL,
    "trip_price_total": TRIP_PRICE_TOTAL_SQL,
    "payable_bonus_amounts": PAYABLE_BONUS_SQL,
    "peak_hour_flags": PEAK_HOUR_FLAGS_SQL,
    "enrollment_local_week": ENROLLMENT_LOCAL_WEEK_SQL,
    "driver_display_names": DRIVER_DISPLAY_NAMES_SQL,
    "active_cars_month": ACTIVE_CARS_MONTH_SQL,
    "roster_fleet_activity": ROSTER_FLEET_ACTIVITY_SQL,
}


# --- analytic and audit queries -------------------------------------------------

_F = "company_id IN (SELECT company_id FROM fleets)"
_WK = "CAST(date_trunc('week', created_date_local) AS DATE)"
_HWK = "CAST(date_trunc('week', created_hour_local) AS DATE)"


def cell_peak_sql(dow: str, hour: str) -> str:
    parts = []
    for day, ranges in sorted(PEAK_SCHEDULE.items()):
        hrs = " OR ".join(f"{hour} BETWEEN {a} AND {b}" for a, b in ranges)
        parts.append(f"({dow} = {day} AND ({hrs}))")
    return "(" + " OR ".join(parts) + ")"


def _over(expr: str) -> str:
    return f"{expr} OVER (PARTITION BY id ORDER BY wk)"


CAR_WEEK_TREND_SQL = with_ctes("fleets") + f""", t AS (
  SELECT driver_car_id AS id, {_WK} AS wk, {hours_sql('sum(has_order + waiting_orders)')} AS oh,
         CAST(sum(gmv_eur) AS DECIMAL(28,2)) AS gmv
  FROM activity WHERE {_F} AND driver_car_id > 0 GROUP BY 1, 2)
SELECT id, wk, oh, gmv, {_over('lag(wk)')} AS prev_wk, {_over('lag(oh)')} AS prev_oh, {_over('lag(gmv)')} AS prev_gmv,
  oh - {_over('lag(oh)')} AS d_oh, CAST(gmv - {_over('lag(gmv)')} AS DECIMAL(29,2)) AS d_gmv,
  CAST(date_diff('day', {_over('lag(wk)')}, wk) // 7 AS INTEGER) AS gap_weeks
FROM t"""

FLEET_WEEK_SUMMARY_SQL = with_ctes("fleets") + f""", s AS (
  SELECT company_id AS cid, {_WK} AS wk,
         count(DISTINCT CASE WHEN driver_car_id > 0 THEN driver_car_id END) AS cars, count(DISTINCT driver_id) AS drivers,
         sum(has_order + waiting_orders) AS om, sum(has_order) AS bm, sum(gmv_eur) AS gmv, sum(finished_rides) AS rides, sum({CXL}) AS cxl
  FROM activity WHERE {_F} GROUP BY 1, 2),
p AS (
  SELECT company_id AS cid, {_HWK} AS wk,
         sum(CASE WHEN {peak_sql('created_hour_local')} THEN has_order + waiting_orders ELSE 0 END) AS pm
  FROM activity_hourly WHERE {_F} GROUP BY 1, 2)
SELECT s.cid, s.wk, s.cars, s.drivers, {hours_sql('s.om')} AS oh, {hours_sql('s.bm')} AS busy, {hours_sql('p.pm')} AS peak,
  CAST(s.gmv AS DECIMAL(28,2)) AS gmv, CAST(s.rides AS BIGINT) AS rides, CAST(s.cxl AS BIGINT) AS cxl
FROM s LEFT JOIN p ON p.cid = s.cid AND p.wk = s.wk"""

FLEET_TOP_CARS_MONTH_SQL = with_ctes("cm") + """SELECT ym, cid, CAST(rank AS INTEGER) AS rank, id, reg, gmv, oh FROM (
  SELECT *, row_number() OVER (PARTITION BY ym, cid ORDER BY gmv DESC NULLS LAST, id) AS rank FROM cm) WHERE rank <= 10"""

FLEET_TOP_DRIVERS_MONTH_SQL = with_ctes("dm") + """SELECT ym, cid, CAST(rank AS INTEGER) AS rank, id, name, gmv, oh FROM (
  SELECT *, row_number() OVER (PARTITION BY ym, cid ORDER BY gmv DESC NULLS LAST, id) AS rank FROM dm) WHERE rank <= 10"""

PEAK_HOUR_HEATMAP_SQL = with_ctes("fleets") + f"""SELECT company_id AS cid, CAST(dayofweek(created_hour_local) + 1 AS INTEGER) AS dow,
  CAST(hour(created_hour_local) AS INTEGER) AS hour, CAST(sum(has_order + waiting_orders) AS BIGINT) AS online,
  CAST(sum(has_order) AS BIGINT) AS busy, count(*) AS rows, bool_and({peak_sql('created_hour_local')}) AS is_peak
FROM activity_hourly WHERE {_F} GROUP BY 1, 2, 3"""

PEAK_SCHEDULE_FIT_SQL = with_ctes("fleets") + f""", heat AS (
  SELECT company_id AS cid, dayofweek(created_hour_local) + 1 AS dow, hour(created_hour_local) AS hour,
         sum(has_order + waiting_orders) AS online
  FROM activity_hourly WHERE {_F} GROUP BY 1, 2, 3),
grid AS (SELECT f.cid, c // 24 + 1 AS dow, c % 24 AS hour FROM (SELECT DISTINCT company_id AS cid FROM fleets) f, range(168) t(c)),
filled AS (
  SELECT g.cid, g.dow, g.hour, COALESCE(h.online, 0) AS online, {cell_peak_sql('g.dow', 'g.hour')} AS cur
  FROM grid g LEFT JOIN heat h ON h.cid = g.cid AND h.dow = g.dow AND h.hour = g.hour),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY online DESC, dow, hour) <= 84 AS best FROM filled)
SELECT cid,
  CASE WHEN sum(online) <> 0 THEN CAST(COALESCE(sum(online) FILTER (WHERE best), 0) AS DOUBLE) / CAST(sum(online) AS DOUBLE) END AS best_share,
  CASE WHEN sum(online) <> 0 THEN CAST(COALESCE(sum(online) FILTER (WHERE cur), 0) AS DOUBLE) / CAST(sum(online) AS DOUBLE) END AS current_share,
  CAST(count(*) FILTER (WHERE best AND cur) AS INTEGER) AS overlap
FROM ranked GROUP BY cid"""

DRIVER_CAR_SHARING_SQL = f"""WITH f AS (
  SELECT driver_id, driver_car_id, created_date_local AS d, {_WK} AS wk FROM activity WHERE driver_car_id > 0)
SELECT 'car' AS kind, driver_car_id AS entity, wk, count(DISTINCT driver_id) AS n, count(DISTINCT d) AS days
FROM f GROUP BY 2, 3 HAVING count(DISTINCT driver_id) >= 2
UNION ALL
SELECT 'driver' AS kind, driver_id AS entity, wk, count(DISTINCT driver_car_id) AS n, count(DISTINCT d) AS days
FROM f GROUP BY 2, 3 HAVING count(DISTINCT driver_car_id) >= 2"""

FLEET_MONTH_SHARE_SQL = with_ctes("fleets") + f""", m AS (
  SELECT strftime(created_date_local, '%Y-%m') AS ym, company_id AS cid, CAST(sum(gmv_eur) AS DECIMAL(28,2)) AS gmv,
         CAST(sum(has_order + waiting_orders) AS BIGINT) AS minutes, CAST(sum(finished_rides) AS BIGINT) AS rides
  FROM activity WHERE {_F} GROUP BY 1, 2)
SELECT ym, cid, gmv, minutes, rides,
""" + ",\n".join(
    f"  CASE WHEN sum({c}) OVER (PARTITION BY ym) <> 0 THEN CAST({c} AS DOUBLE) / CAST(sum({c}) OVER (PARTITION BY ym) AS DOUBLE) END AS {c}_share"
    for c in ("gmv", "minutes", "rides")
) + "\nFROM m"

DRIVER_CANCELLATION_RATES_SQL = with_ctes("fleets") + f""", m AS (
  SELECT strftime(created_date_local, '%Y-%m') AS ym, driver_id, CAST(sum(accepted_orders_tries) AS BIGINT) AS acc,
         CAST(sum(client_cancelled_after_accepted_tries) AS BIGINT) AS after_accept,
         CAST(sum(client_cancelled_after_arrived_tries) AS BIGINT) AS after_arrival,
         CAST(sum(client_cancelled_after_pickup_tries) AS BIGINT) AS after_pickup,
         CAST(sum(client_noshows_tries) AS BIGINT) AS noshow, CAST(sum(payment_booking_fails_tries) AS BIGINT) AS payment_fail
  FROM activity WHERE {_F} GROUP BY 1, 2)
SELECT *, CASE WHEN acc <> 0 THEN CAST(after_accept + after_arrival + after_pickup + noshow + payment_fail AS DOUBLE) / CAST(acc AS DOUBLE) END AS rate
FROM m"""

UNKNOWN_CARS_SQL = with_ctes("fleets") + f"""SELECT driver_car_id, count(DISTINCT created_date_local) AS days,
  min(created_date_local) AS first_date, max(created_date_local) AS last_date, CAST(sum(gmv_eur) AS DECIMAL(28,2)) AS gmv
FROM activity a WHERE {_F} AND driver_car_id > 0 AND NOT EXISTS (SELECT 1 FROM car c WHERE c.id = a.driver_car_id)
GROUP BY 1"""

UNKNOWN_DRIVERS_SQL = with_ctes("fleets") + f""", g AS (
  SELECT driver_id, company_id, count(*) AS rows FROM activity a
  WHERE {_F} AND NOT EXISTS (SELECT 1 FROM driver d WHERE d.target_id = a.driver_id AND d.company_id = a.company_id)
  GROUP BY 1, 2)
SELECT g.driver_id, g.company_id, g.rows, x.target_id IS NOT NULL AS other_fleet
FROM g LEFT JOIN (SELECT DISTINCT target_id FROM driver) x ON x.target_id = g.driver_id"""

CAR_FLEET_MOVES_SQL = f"""WITH p AS (SELECT DISTINCT driver_car_id, {_WK} AS wk, company_id FROM activity WHERE driver_car_id > 0)
SELECT p.driver_car_id, p.wk, count(*) AS fleets, list_sort(list(p.company_id)) AS companies, c.company_id AS dim_company,
  COALESCE(list_contains(list(p.company_id), c.company_id), false) AS dim_in_week
FROM p LEFT JOIN car c ON c.id = p.driver_car_id GROUP BY p.driver_car_id, p.wk, c.company_id HAVING count(*) >= 2"""

LATE_ARRIVAL_PROFILE_SQL = """WITH g AS (
  SELECT created_date_local, CAST(date_diff('day', created_date_local, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS lag_days,
         count(*) AS rows, CAST(sum(gmv_eur) AS DECIMAL(28,2)) AS gmv
  FROM activity GROUP BY 1, 2)
SELECT *, CAST(rows AS DOUBLE) / CAST(sum(rows) OVER (PARTITION BY created_date_local) AS DOUBLE) AS share FROM g"""

DAILY_HOURLY_RECONCILE_SQL = f"""WITH d AS (
  SELECT driver_id, driver_car_id, company_id, {_WK} AS wk, sum(has_order) AS b, sum(waiting_orders) AS w FROM activity GROUP BY 1, 2, 3, 4),
h AS (
  SELECT driver_id, driver_car_id, company_id, {_HWK} AS wk, sum(has_order) AS b, sum(waiting_orders) AS w FROM activity_hourly GROUP BY 1, 2, 3, 4),
j AS (
  SELECT COALESCE(d.driver_id, h.driver_id) AS driver_id, CASE WHEN d.driver_id IS NOT NULL THEN d.driver_car_id ELSE h.driver_car_id END AS driver_car_id,
         COALESCE(d.company_id, h.company_id) AS company_id, COALESCE(d.wk, h.wk) AS wk,
         CAST(COALESCE(d.b, 0) AS BIGINT) AS d_busy, CAST(COALESCE(h.b, 0) AS BIGINT) AS h_busy,
         CAST(COALESCE(d.w, 0) AS BIGINT) AS d_wait, CAST(COALESCE(h.w, 0) AS BIGINT) AS h_wait
  FROM d FULL OUTER JOIN h ON d.driver_id = h.driver_id AND d.driver_car_id IS NOT DISTINCT FROM h.driver_car_id
    AND d.company_id = h.company_id AND d.wk = h.wk)
SELECT * FROM j WHERE d_busy <> h_busy OR d_wait <> h_wait"""

FLEET_WEEK_ROLLUP_SQL = with_ctes("cw") + f""", r AS (SELECT cw.* FROM cw JOIN weeks w ON w.ym = cw.ym AND w.wk = cw.wk)
SELECT CASE grouping(cid, wk) WHEN 0 THEN 'fleet_week' WHEN 1 THEN 'fleet' WHEN 2 THEN 'week' ELSE 'all' END AS level,
  cid, wk, count(DISTINCT id) AS cars, {round_sql('sum(oh)', 1)} AS oh, CAST(sum(gmv) AS DECIMAL(28,2)) AS gmv, CAST(sum(rides) AS BIGINT) AS rides
FROM r GROUP BY CUBE (cid, wk)"""

CALCULATION_LATEST_STATE_SQL = f"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY period_enrollment_id, condition_id ORDER BY calculated_at DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY period_enrollment_id, condition_id) AS calcs
  FROM calculation)
SELECT period_enrollment_id, condition_id, id, calculated_at, bonus_id,
  {json_number_sql('calculation_state', '$.online_hours')} AS c_oh,
  {json_number_sql('calculation_state', '$.online_hours_during_peak_hours')} AS c_ph,
  {json_number_sql('calculation_state', '$.acceptance_rate')} AS c_ar,
  {trip_total_sql('calculation_state')} AS c_gmv, calcs
FROM r WHERE rn = 1"""

FLEET_GMV_ANOMALIES_SQL = with_ctes("fleets") + f""", c AS (
  SELECT company_id AS cid, {_WK} AS wk, driver_car_id AS id, CAST(sum(gmv_eur) AS DOUBLE) AS gmv
  FROM activity WHERE {_F} AND driver_car_id > 0 GROUP BY 1, 2, 3 HAVING sum(gmv_eur) IS NOT NULL),
s AS (SELECT cid, wk, avg(gmv) AS mean, stddev_pop(gmv) AS std FROM c GROUP BY 1, 2 HAVING count(*) >= 5 AND stddev_pop(gmv) > 0)
SELECT c.cid, c.wk, c.id, c.gmv, s.mean, s.std, (c.gmv - s.mean) / s.std AS z
FROM c JOIN s ON s.cid = c.cid AND s.wk = c.wk WHERE abs(c.gmv - s.mean) > 3 * s.std"""

BONUS_STATE_AUDIT_SQL = f"""WITH ids AS (SELECT DISTINCT bonus_id FROM calculation WHERE bonus_id IS NOT NULL),
j AS (SELECT ids.bonus_id, b.id, b.state, {json_number_sql('b.earning', '$.amount')} AS amount FROM ids LEFT JOIN bonus b ON b.id = ids.bonus_id)
SELECT CASE WHEN id IS NULL THEN '<missing>' WHEN state IS NULL THEN '<null>' ELSE state END AS state_group, count(*) AS bonuses,
  bool_or(id IS NOT NULL AND (state IS NULL OR state NOT IN ('cancelled', 'failed'))) AS payable,
  CAST(round(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(30,10))), 2) AS DOUBLE) AS amount,
  count(*) FILTER (WHERE amount < 0) AS negative
FROM j GROUP BY 1"""

CAMPAIGN_CALCULATION_BACKLOG_SQL = """WITH e AS (
  SELECT e.* FROM enrollment e WHERE e.target_type = 'car'
    AND EXISTS (SELECT 1 FROM campaign c WHERE c.id = e.campaign_id AND contains(c.name, 'CarBranding'))),
k AS (
  SELECT k.period_enrollment_id, bool_or(b.id IS NOT NULL) AS any_paid, max(k.calculated_at) AS last_at
  FROM calculation k LEFT JOIN bonus b ON b.id = k.bonus_id AND b.state = 'paid' GROUP BY 1)
SELECT e.campaign_id, CAST(timezone('Europe/Madrid', timezone('UTC', e.start)) AS DATE) AS wk, count(*) AS enrolled,
  count(k.period_enrollment_id) AS calculated, count(*) - count(k.period_enrollment_id) AS uncalculated,
  count(*) FILTER (WHERE k.any_paid) AS paid, max(k.last_at) AS last_calculated
FROM e LEFT JOIN k ON k.period_enrollment_id = e.id GROUP BY 1, 2"""

BRANDING_VALIDITY_REPORT_SQL = with_ctes("camp") + """SELECT c.ym, c.id, c.wk, c.cid, c.brand_pct, c.brand_amt,
  COALESCE((SELECT list_sort(list(DISTINCT k.condition_id)) FROM calc k
            WHERE k.ym = c.ym AND k.id = c.id AND k.wk = c.wk AND k.pct IS NOT NULL), []) AS conditions
FROM camp c WHERE c.brand_pct NOT IN (0, 6, 8)"""

CAMPAIGN_VS_ACTIVITY_GAP_SQL = with_ctes("scorecard") + """SELECT cmp.ym, cmp.id, cmp.wk, cwm.a_oh, cmp.c_oh, cmp.c_oh - cwm.a_oh AS d_oh,
  pkm.peak AS a_peak, cmp.c_ph, cmp.c_ph - pkm.peak AS d_ph, cwm.a_gmv, cmp.c_gmv, cmp.c_gmv - cwm.a_gmv AS d_gmv
FROM cmp JOIN cwm ON cwm.ym = cmp.ym AND cwm.id = cmp.id AND cwm.wk = cmp.wk
LEFT JOIN pkm ON pkm.ym = cmp.ym AND pkm.id = cmp.id AND pkm.wk = cmp.wk"""

CAR_TIER_STREAKS_SQL = with_ctes("scorecard") + """, l AS (
  SELECT id, wk, arg_max(COALESCE(tier, 'none'), ym) AS tier, arg_max(fleet_bonus, ym) AS fb FROM scorecard GROUP BY id, wk),
m AS (
  SELECT *, CASE WHEN lag(wk) OVER w IS NULL OR CAST(lag(wk) OVER w + INTERVAL 7 DAY AS DATE) <> wk OR lag(tier) OVER w <> tier
                 THEN 1 ELSE 0 END AS new
  FROM l WINDOW w AS (PARTITION BY id ORDER BY wk)),
s AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY wk ROWS UNBOUNDED PRECEDING) AS streak FROM m)
SELECT id, min(tier) AS tier, min(wk) AS first_wk, max(wk) AS last_wk, CAST(count(*) AS INTEGER) AS weeks,
  CAST(sum(fb) AS DECIMAL(30,2)) AS bonus
FROM s GROUP BY id, streak"""

_OLD = "AND driver_car_id > 0 AND loaded_at < TIMESTAMPTZ '2026-11-11 00:00:00+00'"
_CW_OLD = (
    _CTE["cw_sums"].replace("cw_sums AS", "cw_sums_old AS").replace("AND driver_car_id > 0", _OLD)
    + ",\n"
    + _CTE["cw"].replace("cw AS", "cw_old AS").replace("FROM cw_sums s", "FROM cw_sums_old s")
)
LATE_ROW_RESTATEMENT_SQL = with_ctes("cw") + ", " + _CW_OLD + """
SELECT COALESCE(o.ym, n.ym) AS ym, COALESCE(o.id, n.id) AS id, COALESCE(o.cid, n.cid) AS cid, COALESCE(o.wk, n.wk) AS wk,
  o.oh AS old_oh, n.oh AS new_oh, o.gmv AS old_gmv, n.gmv AS new_gmv, o.rides AS old_rides, n.rides AS new_rides
FROM cw_old o FULL OUTER JOIN cw n ON o.ym = n.ym AND o.id = n.id AND o.cid = n.cid AND o.wk = n.wk
WHERE o.ym IS NULL OR n.ym IS NULL OR o.oh IS DISTINCT FROM n.oh OR o.gmv IS DISTINCT FROM n.gmv OR o.rides IS DISTINCT FROM n.rides"""

# Runs of consecutive online wall-clock hours per driver (gaps and islands).
DRIVER_SHIFTS_SQL = f"""WITH q AS (
  SELECT driver_id, created_hour_local AS ts, driver_car_id, has_order, waiting_orders
  FROM activity_hourly
  WHERE has_order IS NOT NULL AND waiting_orders IS NOT NULL AND has_order + waiting_orders > 0
), h AS (
  SELECT driver_id, ts, sum(has_order + waiting_orders) AS online_min, sum(has_order) AS busy_min
  FROM q GROUP BY driver_id, ts
), s0 AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY driver_id ORDER BY ts) + INTERVAL 1 HOUR = ts THEN 0 ELSE 1 END AS new
  FROM h
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY driver_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift
  FROM s0
), c AS (
  SELECT s.driver_id, s.shift, count(DISTINCT q.driver_car_id) AS cars
  FROM q JOIN s ON q.driver_id = s.driver_id AND q.ts = s.ts
  WHERE q.driver_car_id > 0
  GROUP BY s.driver_id, s.shift
)
SELECT s.driver_id, min(s.ts) AS shift_start, max(s.ts) + INTERVAL 1 HOUR AS shift_end,
       CAST(count(*) AS INTEGER) AS hours, CAST(sum(online_min) AS BIGINT) AS online_min,
       CAST(sum(busy_min) AS BIGINT) AS busy_min,
       CAST(count(*) FILTER (WHERE {peak_sql('s.ts')}) AS INTEGER) AS peak_hours,
       CAST(coalesce(max(c.cars), 0) AS BIGINT) AS cars
FROM s LEFT JOIN c ON s.driver_id = c.driver_id AND s.shift = c.shift
GROUP BY s.driver_id, s.shift
"""

# Drivers with at least half a percent of a month's rostered rides (exact sums).
HEAVY_DRIVER_MONTHS_SQL = with_ctes("fleets") + f""", per AS (
  SELECT strftime(created_date_local, '%Y-%m') AS ym, driver_id, sum(coalesce(finished_rides, 0)) AS rides
  FROM activity WHERE {_F}
  GROUP BY ALL
), t AS (SELECT ym, sum(rides) AS total FROM per GROUP BY ym)
SELECT per.ym, per.driver_id, CAST(per.rides AS BIGINT) AS rides
FROM per JOIN t ON per.ym IS NOT DISTINCT FROM t.ym
WHERE t.total > 0 AND per.rides >= 0.005 * t.total
"""

# Enrollments whose start or target type keeps them out of weekly reports.
ENROLLMENT_START_AUDIT_SQL = """WITH e AS (
  SELECT id, campaign_id, target_id, target_type, timezone('Europe/Madrid', timezone('UTC', start)) AS local
  FROM enrollment
), f AS (
  SELECT id, campaign_id, CAST(local AS DATE) AS wk,
    isodow(CAST(local AS DATE)) <> 1 AS not_monday,
    CAST(local AS TIME) <> TIME '00:00:00' AS not_midnight,
    lower(target_type) = 'car' AND target_type <> 'car' AS type_case,
    lower(target_type) = 'car' AND NOT EXISTS (SELECT 1 FROM car WHERE car.id = e.target_id) AS unknown_car,
    NOT EXISTS (SELECT 1 FROM campaign WHERE campaign.id = e.campaign_id) AS unknown_campaign
  FROM e
)
SELECT * FROM f WHERE not_monday OR not_midnight OR type_case OR unknown_car OR unknown_campaign
"""

REFERENCE_SQL.update(
    {
        "car_week_trend": CAR_WEEK_TREND_SQL,
        "fleet_week_summary": FLEET_WEEK_SUMMARY_SQL,
        "fleet_top_cars_month": FLEET_TOP_CARS_MONTH_SQL,
        "fleet_top_drivers_month": FLEET_TOP_DRIVERS_MONTH_SQL,
        "peak_hour_heatmap": PEAK_HOUR_HEATMAP_SQL,
        "peak_schedule_fit": PEAK_SCHEDULE_FIT_SQL,
        "driver_car_sharing": DRIVER_CAR_SHARING_SQL,
        "fleet_month_share": FLEET_MONTH_SHARE_SQL,
        "driver_cancellation_rates": DRIVER_CANCELLATION_RATES_SQL,
        "unknown_cars": UNKNOWN_CARS_SQL,
        "unknown_drivers": UNKNOWN_DRIVERS_SQL,
        "car_fleet_moves": CAR_FLEET_MOVES_SQL,
        "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
        "daily_hourly_reconcile": DAILY_HOURLY_RECONCILE_SQL,
        "fleet_week_rollup": FLEET_WEEK_ROLLUP_SQL,
        "calculation_latest_state": CALCULATION_LATEST_STATE_SQL,
        "fleet_gmv_anomalies": FLEET_GMV_ANOMALIES_SQL,
        "bonus_state_audit": BONUS_STATE_AUDIT_SQL,
        "campaign_calculation_backlog": CAMPAIGN_CALCULATION_BACKLOG_SQL,
        "branding_validity_report": BRANDING_VALIDITY_REPORT_SQL,
        "campaign_vs_activity_gap": CAMPAIGN_VS_ACTIVITY_GAP_SQL,
        "car_tier_streaks": CAR_TIER_STREAKS_SQL,
        "late_row_restatement": LATE_ROW_RESTATEMENT_SQL,
        "driver_shifts": DRIVER_SHIFTS_SQL,
        "heavy_driver_months_approx": HEAVY_DRIVER_MONTHS_SQL,
        "enrollment_start_audit": ENROLLMENT_START_AUDIT_SQL,
    }
)
