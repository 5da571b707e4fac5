"""Organisation constants and journal labels.

These are the fixed values the general-ledger import expects. They live here,
not inside operators, so that another organisation can change them in one place.
"""

from __future__ import annotations

import datetime as _dt

# Journal header labels used by every journal kind.
SOURCE_NAME = "Web Budget"
CURRENCY = "THB"
ENCUMBRANCE_LABEL = "Web Encumbrance"

# Thai labels. "เงินกันเหลื่อมปี" = carry-forward reservation, "เลขที่เงินกัน" = reservation
# number, "เงินกัน" = reservation, "โอนจัดสรร" = allocation transfer, "โอนเงินกลับ" = return.
CARRY_FORWARD_WORD = "เงินกันเหลื่อมปี"
RESERVATION_NO_WORD = "เลขที่เงินกัน"
BUDGET_RESERVATION_CATEGORY = "Budget - เงินกัน"
TRANSFER_CATEGORY = "Budget - โอนจัดสรร"
RETURN_CATEGORY = "Budget - โอนเงินกลับ"

# Transfer types that tell journal kinds apart in the interface table.
TRANSFER_TYPE_CENTRAL = "CARRYFWD"
TRANSFER_TYPE_REGIONAL = "CARRYPRPO"
TRANSFER_TYPE_RETURN = "RETURN"
TRANSFER_TYPE_RECEIPT = "RECEIPT"
TRANSFER_TYPE_RECEIPT_EXTRA = "RECEIPT_EXTRA"
TRANSFER_TYPE_TRANSFER = "TRANSFER"
TRANSFER_TYPE_PLAN = "ALLOCATE"
TRANSFER_TYPE_CODE_CHANGE = "CODECHANGE"

# Keys of the system configuration table (case-sensitive).
LEDGER_KEY = "Ledger"
FINAL_BUDGET_KEY = "FinalBudgetName"
INTERFACE_KEY = "ConnectInterface"

# Central office codes used as segments 1 and 2 of receipt and transfer journals.
CENTRAL_DEPARTMENT = "2900600000"
CENTRAL_COST_CENTER = "2900600000"
SUPPLEMENTARY_COST_CENTER = "2906999999"

# Segment defaults: budget code, plan/product/activity, spare 1 and spare 2.
ZERO_BUDGET_CODE = "0" * 20
ZERO_CODE5 = "00000"
SPARE1 = "00"
SPARE2 = "000"
BG_FUND_SOURCE = "400"
DEFAULT_RETURN_SOURCE = "100"
NO_PLAN = 90000

# Text widths of segments 1..13 in the journal contract (segment 3 is a number).
SEGMENT_WIDTHS = (10, 10, None, 3, 5, 5, 5, 6, 20, 10, 6, 2, 3)

# Lot types left out of available balances and drawdowns: T return pool, R reserved.
INELIGIBLE_LOT_TYPES = ("T", "R")
# Document statuses.
SAVED = "80101"
POSTED = "80201"
RECEIPT_PENDING = "R"
RECEIPT_CONFIRMED = "C"
PLAN_DRAFT = "B"
PLAN_CONFIRMED = "C"
# Type of the request line that is the header of a receipt document.
RECEIPT_HEADER = 2

# Buddhist Era offset; the fiscal year starts on 1 October.
BE_OFFSET = 543

# Default clock for jobs that stamp batches: fixed so that reruns give the same rows.
DEFAULT_AS_OF = _dt.datetime(2026, 4, 22, 0, 0, 0)

