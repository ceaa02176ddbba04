-- needs: economics_by_segment
SELECT COLUMNS('^(segment_|loans|funded|default|interest_received|net_recoveries)'),
    COLUMNS('applied$|shortfall$|^net_credit_loss'),
    COLUMNS('^observed_|_proxy$|_ratio$|_multiple$')
FROM economics_by_segment WHERE segment_value IS NOT NULL
