-- Standard element names per KPI with their priority (position in the KPI's list, best first).
exact_tags(financial_tag, kpi, tag_priority) AS (
  VALUES
    ('Revenues', 'revenue', 0),
    ('RevenueFromContractWithCustomerExcludingAssessedTax', 'revenue', 1),
    ('SalesRevenueNet', 'revenue', 2),
    ('SalesRevenueGoodsNet', 'revenue', 3),
    ('SalesRevenueServicesNet', 'revenue', 4),
    ('OperatingRevenues', 'revenue', 5),
    ('Revenue', 'revenue', 6),
    ('RevenueFromContractWithCustomerIncludingAssessedTax', 'revenue', 7),
    ('RevenueFromContractsWithCustomers', 'revenue', 8),
    ('InterestAndDividendIncomeOperating', 'revenue', 9),
    ('InterestIncomeOperating', 'revenue', 10),
    ('RevenuesTotal', 'revenue', 11),
    ('RealEstateRevenue', 'revenue', 12),
    ('OilAndGasRevenue', 'revenue', 13),
    ('FinancialServicesRevenue', 'revenue', 14),
    ('ElectricUtilityRevenue', 'revenue', 15),
    ('ServiceRevenue', 'revenue', 16),
    ('TotalRevenues', 'revenue', 17),
    ('RevenuesNetOfInterestExpense', 'revenue', 18),
    ('CostOfGoodsAndServicesSold', 'cost_of_revenue', 0),
    ('CostOfRevenue', 'cost_of_revenue', 1),
    ('CostOfGoodsSold', 'cost_of_revenue', 2),
    ('CostOfSales', 'cost_of_revenue', 3),
    ('CostOfServices', 'cost_of_revenue', 4),
    ('CostOfServicesSold', 'cost_of_revenue', 5),
    ('CostOfGoodsAndServiceExcludingDepreciationDepletionAndAmortization', 'cost_of_revenue', 6),
    ('CostOfSalesTotal', 'cost_of_revenue', 7),
    ('CostOfDirectMaterialsAndLabor', 'cost_of_revenue', 8),
    ('CostOfGoodsAndServicesSoldSubjectToOperatingLeases', 'cost_of_revenue', 9),
    ('GrossProfit', 'gross_profit', 0),
    ('GrossMargin', 'gross_profit', 1),
    ('OperatingIncomeLoss', 'operating_income', 0),
    ('ProfitLossFromOperatingActivities', 'operating_income', 1),
    ('OperatingProfitLoss', 'operating_income', 2),
    ('OperatingIncome', 'operating_income', 3),
    ('OperatingLoss', 'operating_income', 4),
    ('DepreciationDepletionAndAmortization', 'depreciation_amortization', 0),
    ('DepreciationAndAmortization', 'depreciation_amortization', 1),
    ('Depreciation', 'depreciation_amortization', 2),
    ('AmortizationOfIntangibleAssets', 'depreciation_amortization', 3),
    ('DepreciationAmortizationAndOther', 'depreciation_amortization', 4),
    ('DepreciationAmortizationAndImpairment', 'depreciation_amortization', 5),
    ('DepreciationExpense', 'depreciation_amortization', 6),
    ('AmortizationExpense', 'depreciation_amortization', 7),
    ('DepreciationAndAmortizationExpense', 'depreciation_amortization', 8),
    ('AmortisationExpense', 'depreciation_amortization', 9),
    ('DepreciationAmortisationExpense', 'depreciation_amortization', 10),
    ('AmortisationOfIntangibleAssets', 'depreciation_amortization', 11),
    ('DepreciationDepletionAndAmortizationExpense', 'depreciation_amortization', 12),
    ('DepreciationNonproduction', 'depreciation_amortization', 13),
    ('DepreciationProduction', 'depreciation_amortization', 14),
    ('IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest', 'income_before_tax', 0),
    ('IncomeLossFromContinuingOperationsBeforeIncomeTaxesForeignAndDomestic', 'income_before_tax', 1),
    ('IncomeLossBeforeIncomeTaxesMinorityInterestAndExtraordinaryItems', 'income_before_tax', 2),
    ('ProfitLossBeforeTax', 'income_before_tax', 3),
    ('ProfitLossBeforeIncomeTax', 'income_before_tax', 4),
    ('IncomeLossBeforeIncomeTaxes', 'income_before_tax', 5),
    ('NetIncomeLoss', 'net_income', 0),
    ('NetIncomeLossAvailableToCommonStockholdersBasic', 'net_income', 1),
    ('ProfitLoss', 'net_income', 2),
    ('ProfitLossAttributableToOwnersOfParent', 'net_income', 3),
    ('ProfitLossAttributableToOwners', 'net_income', 4),
    ('ComprehensiveIncomeNetOfTax', 'net_income', 5),
    ('Assets', 'total_assets', 0),
    ('AssetsTotal', 'total_assets', 1),
    ('Liabilities', 'total_liabilities', 0),
    ('LiabilitiesTotal', 'total_liabilities', 1),
    ('StockholdersEquity', 'equity', 0),
    ('StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest', 'equity', 1),
    ('Equity', 'equity', 2),
    ('EquityAttributableToOwnersOfParent', 'equity', 3),
    ('AccountsReceivableNetCurrent', 'receivables', 0),
    ('AccountsAndNotesReceivableNetCurrent', 'receivables', 1),
    ('AccountsReceivableNet', 'receivables', 2),
    ('TradeAndOtherCurrentReceivables', 'receivables', 3),
    ('TradeReceivables', 'receivables', 4),
    ('CurrentTradeReceivables', 'receivables', 5),
    ('AccountsPayableCurrent', 'payables', 0),
    ('AccountsPayable', 'payables', 1),
    ('TradeAndOtherCurrentPayables', 'payables', 2),
    ('TradePayables', 'payables', 3),
    ('CurrentTradePayables', 'payables', 4),
    ('InventoryNet', 'inventory', 0),
    ('InventoryRawMaterials', 'inventory', 1),
    ('Inventories', 'inventory', 2),
    ('InventoriesTotal', 'inventory', 3),
    ('InventoryFinishedGoods', 'inventory', 4),
    ('NetCashProvidedByUsedInOperatingActivities', 'operating_cash_flow', 0),
    ('CashFlowsFromUsedInOperatingActivities', 'operating_cash_flow', 1),
    ('CashFlowFromUsedInOperatingActivities', 'operating_cash_flow', 2),
    ('NetCashFlowsFromUsedInOperatingActivities', 'operating_cash_flow', 3),
    ('NetCashProvidedByUsedInInvestingActivities', 'investing_cash_flow', 0),
    ('CashFlowsFromUsedInInvestingActivities', 'investing_cash_flow', 1),
    ('NetCashFlowsFromUsedInInvestingActivities', 'investing_cash_flow', 2),
    ('NetCashProvidedByUsedInFinancingActivities', 'financing_cash_flow', 0),
    ('CashFlowsFromUsedInFinancingActivities', 'financing_cash_flow', 1),
    ('NetCashFlowsFromUsedInFinancingActivities', 'financing_cash_flow', 2),
    ('PaymentsToAcquirePropertyPlantAndEquipment', 'capex', 0),
    ('PaymentsToAcquireProductiveAssets', 'capex', 1),
    ('PaymentsToAcquirePropertyPlantAndEquipmentAndIntangibleAssets', 'capex', 2),
    ('PurchaseOfPropertyPlantAndEquipment', 'capex', 3),
    ('PurchaseOfIntangibleAssets', 'capex', 4),
    ('PaymentsForPurchaseOfPropertyPlantAndEquipment', 'capex', 5)
)
