"""Financial concepts: the 18 KPIs and the rules that map filing elements to them.

These are business definitions, kept as plain data so that every rule is
visible in one place and can be turned into a small literal DataFrame or a
column expression.
"""

from __future__ import annotations

# The 18 KPI columns of the panel, in panel column order.
KPIS = [
    "revenue",
    "cost_of_revenue",
    "gross_profit",
    "operating_income",
    "depreciation_amortization",
    "income_before_tax",
    "net_income",
    "total_assets",
    "total_liabilities",
    "equity",
    "receivables",
    "payables",
    "inventory",
    "operating_cash_flow",
    "investing_cash_flow",
    "financing_cash_flow",
    "capex",
    "ebitda",
]

# The 17 KPIs that come from tagged facts; ebitda is always derived.
TAGGED_KPIS = KPIS[:-1]

# Balance-sheet KPIs measured at an instant (duration 0 quarters).
INSTANT_KPIS = [
    "total_assets",
    "total_liabilities",
    "equity",
    "receivables",
    "payables",
    "inventory",
]

# Standard taxonomy element names per KPI, best first. The zero-based position
# in each list is the element's priority (exact tier).
EXACT_TAGS = {
    "revenue": [
        "Revenues",
        "RevenueFromContractWithCustomerExcludingAssessedTax",
        "SalesRevenueNet",
        "SalesRevenueGoodsNet",
        "SalesRevenueServicesNet",
        "OperatingRevenues",
        "Revenue",
        "RevenueFromContractWithCustomerIncludingAssessedTax",
        "RevenueFromContractsWithCustomers",
        "InterestAndDividendIncomeOperating",
        "InterestIncomeOperating",
        "RevenuesTotal",
        "RealEstateRevenue",
        "OilAndGasRevenue",
        "FinancialServicesRevenue",
        "ElectricUtilityRevenue",
        "ServiceRevenue",
        "TotalRevenues",
        "RevenuesNetOfInterestExpense",
    ],
    "cost_of_revenue": [
        "CostOfGoodsAndServicesSold",
        "CostOfRevenue",
        "CostOfGoodsSold",
        "CostOfSales",
        "CostOfServices",
        "CostOfServicesSold",
        "CostOfGoodsAndServiceExcludingDepreciationDepletionAndAmortization",
        "CostOfSalesTotal",
        "CostOfDirectMaterialsAndLabor",
        "CostOfGoodsAndServicesSoldSubjectToOperatingLeases",
    ],
    "gross_profit": ["GrossProfit", "GrossMargin"],
    "operating_income": [
        "OperatingIncomeLoss",
        "ProfitLossFromOperatingActivities",
        "OperatingProfitLoss",
        "OperatingIncome",
        "OperatingLoss",
    ],
    "depreciation_amortization": [
        "DepreciationDepletionAndAmortization",
        "DepreciationAndAmortization",
        "Depreciation",
        "AmortizationOfIntangibleAssets",
        "DepreciationAmortizationAndOther",
        "DepreciationAmortizationAndImpairment",
        "DepreciationExpense",
        "AmortizationExpense",
        "DepreciationAndAmortizationExpense",
        "AmortisationExpense",
        "DepreciationAmortisationExpense",
        "AmortisationOfIntangibleAssets",
        "DepreciationDepletionAndAmortizationExpense",
        "DepreciationNonproduction",
        "DepreciationProduction",
    ],
    "income_before_tax": [
        "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest",
        "IncomeLossFromContinuingOperationsBeforeIncomeTaxesForeignAndDomestic",
        "IncomeLossBeforeIncomeTaxesMinorityInterestAndExtraordinaryItems",
        "ProfitLossBeforeTax",
        "ProfitLossBeforeIncomeTax",
        "IncomeLossBeforeIncomeTaxes",
    ],
    "net_income": [
        "NetIncomeLoss",
        "NetIncomeLossAvailableToCommonStockholdersBasic",
        "ProfitLoss",
        "ProfitLossAttributableToOwnersOfParent",
        "ProfitLossAttributableToOwners",
        "ComprehensiveIncomeNetOfTax",
    ],
    "total_assets": ["Assets", "AssetsTotal"],
    "total_liabilities": ["Liabilities", "LiabilitiesTotal"],
    "equity": [
        "StockholdersEquity",
        "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest",
        "Equity",
        "EquityAttributableToOwnersOfParent",
    ],
    "receivables": [
        "AccountsReceivableNetCurrent",
        "AccountsAndNotesReceivableNetCurrent",
        "AccountsReceivableNet",
        "TradeAndOtherCurrentReceivables",
        "TradeReceivables",
        "CurrentTradeReceivables",
    ],
    "payables": [
        "AccountsPayableCurrent",
        "AccountsPayable",
        "TradeAndOtherCurrentPayables",
        "TradePayables",
        "CurrentTradePayables",
    ],
    "inventory": [
        "InventoryNet",
        "InventoryRawMaterials",
        "Inventories",
        "InventoriesTotal",
        "InventoryFinishedGoods",
    ],
    "operating_cash_flow": [
        "NetCashProvidedByUsedInOperatingActivities",
        "CashFlowsFromUsedInOperatingActivities",
        "CashFlowFromUsedInOperatingActivities",
        "NetCashFlowsFromUsedInOperatingActivities",
    ],
    "investing_cash_flow": [
        "NetCashProvidedByUsedInInvestingActivities",
        "CashFlowsFromUsedInInvestingActivities",
        "NetCashFlowsFromUsedInInvestingActivities",
    ],
    "financing_cash_flow": [
        "NetCashProvidedByUsedInFinancingActivities",
        "CashFlowsFromUsedInFinancingActivities",
        "NetCashFlowsFromUsedInFinancingActivities",
    ],
    "capex": [
        "PaymentsToAcquirePropertyPlantAndEquipment",
        "PaymentsToAcquireProductiveAssets",
        "PaymentsToAcquirePropertyPlantAndEquipmentAndIntangibleAssets",
        "PurchaseOfPropertyPlantAndEquipment",
        "PurchaseOfIntangibleAssets",
        "PaymentsForPurchaseOfPropertyPlantAndEquipment",
    ],
}

# Priorities given to the label and name tiers.
PRESENTATION_PRIORITY = 90
TAXONOMY_PRIORITY = 95
PATTERN_PRIORITY = 99

# Statement-line label rules, first match wins: (kpi, statement types, phrases).
# A phrase is a list of fragments that must appear in this order in the label,
# compared case-insensitively.
PRESENTATION_RULES = [
    ("depreciation_amortization", ["IS", "CF"], [["depreciat"], ["amortiz"]]),
    ("capex", ["CF"], [["property", "plant", "equipment"], ["capital expenditure"]]),
    ("cost_of_revenue", ["IS"], [["cost of sales"], ["cost of revenue"], ["cost of goods"]]),
    ("gross_profit", ["IS"], [["gross profit"], ["gross margin"]]),
    ("operating_income", ["IS"], [["operating income"], ["operating loss"], ["operating profit"]]),
]

# Taxonomy standard-label rules, first match wins: (kpi, phrases).
TAXONOMY_RULES = [
    (
        "depreciation_amortization",
        [["depreciation", "amortization"], ["depreciation expense"], ["amortization expense"]],
    ),
    (
        "revenue",
        [["revenue from contract with customer"], ["sales revenue net"], ["total revenues"]],
    ),
]

# Words that disqualify an element name from a guarded name rule.
GUARD_WORDS = [
    "IncreaseDecrease",
    "Proceeds",
    "Payments",
    "Receipts",
    "CashProvided",
    "Adjustments",
    "Reconciliation",
    "EffectOf",
    "CashEquivalents",
    "Inflow",
    "Outflow",
    "OperatingActivities",
    "InvestingActivities",
    "FinancingActivities",
    "Amortization",
    "Depreciation",
]

# Element-name rules in order, first match wins: (kpi, guarded, mode, strings).
# mode "contains" matches a substring, "equals" the whole name; both ignore case.
PATTERN_RULES = [
    ("revenue", True, "contains", ["Revenue", "Sales", "Turnover"]),
    ("cost_of_revenue", True, "contains", ["CostOfGoods", "CostOfSales", "CostOfRevenue", "CostOfServices"]),
    ("gross_profit", True, "equals", ["GrossProfit", "GrossMargin"]),
    (
        "operating_income",
        True,
        "equals",
        ["OperatingIncomeLoss", "OperatingIncome", "OperatingProfitLoss", "ProfitLossFromOperatingActivities"],
    ),
    (
        "depreciation_amortization",
        False,
        "contains",
        ["DepreciationAndAmortization", "DepreciationExpense", "AmortizationExpense", "AmortisationExpense"],
    ),
    ("income_before_tax", True, "contains", ["BeforeTax", "BeforeIncomeTax", "BeforeIncomeTaxes"]),
    ("net_income", True, "equals", ["NetIncomeLoss", "ProfitLoss", "NetIncome", "ComprehensiveIncome"]),
    ("total_assets", True, "equals", ["Assets", "AssetsTotal"]),
    ("total_liabilities", True, "equals", ["Liabilities", "LiabilitiesTotal"]),
    ("equity", True, "equals", ["StockholdersEquity", "Equity", "EquityAttributableToOwners"]),
    ("receivables", True, "contains", ["AccountsReceivable", "TradeReceivables", "CurrentReceivables"]),
    ("payables", True, "contains", ["AccountsPayable", "TradePayables", "CurrentPayables"]),
    ("inventory", True, "contains", ["InventoryNet", "Inventories", "InventoryRawMaterials"]),
    (
        "operating_cash_flow",
        False,
        "contains",
        [
            "CashProvidedByUsedInOperatingActivities",
            "CashFlowsFromUsedInOperatingActivities",
            "CashFlowFromUsedInOperatingActivities",
        ],
    ),
    (
        "investing_cash_flow",
        False,
        "contains",
        ["CashProvidedByUsedInInvestingActivities", "CashFlowsFromUsedInInvestingActivities"],
    ),
    (
        "financing_cash_flow",
        False,
        "contains",
        ["CashProvidedByUsedInFinancingActivities", "CashFlowsFromUsedInFinancingActivities"],
    ),
    (
        "capex",
        False,
        "contains",
        [
            "PaymentsToAcquirePropertyPlantAndEquipment",
            "PurchaseOfPropertyPlantAndEquipment",
            "PaymentsForPurchaseOfPropertyPlantAndEquipment",
        ],
    ),
]

# Form rank used to prefer primary filings, tested in this order on the
# upper-cased form; anything else (NULL included) ranks OTHER_FORM_RANK.
FORM_RANKS = [(["10-K", "20-F"], 0), (["10-Q"], 1), (["6-K"], 2), (["8-K"], 4)]
OTHER_FORM_RANK = 3

# Entity classes by upper-cased name substring (IFRS is tested on the form).
FUND_WORDS = ["ETF", "TRUST", "FUND", "POOL", "GRANTOR"]
IFRS_FORM_WORDS = ["20-F"]
SHELL_WORDS = ["ACQUISITION", "SPAC", "SHELL", "BLANK CHECK"]
FINANCIAL_WORDS = ["BANK", "INSURANCE", "FINANCIAL", "INVESTMENT", "MUTUAL", "CAPITAL", "LENDING", "CREDIT", "SAVINGS"]

# A company is analysable when fewer than this many KPIs are missing in all its rows.
SPARSE_KPI_LIMIT = 15

# Working-capital items treated as zero when not reported.
ZERO_FILL_ITEMS = ["receivables", "inventory", "payables", "capex"]
