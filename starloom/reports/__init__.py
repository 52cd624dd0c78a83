"""Business reports on order lines. Amounts are summed as exported, with no currency conversion."""
