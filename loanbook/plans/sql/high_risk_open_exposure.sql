-- needs: scored_loans
SELECT scenario_key, addr_state AS state, count(*) AS loans,
    sum(out_prncp) AS exposure_at_default, sum(el) AS expected_loss,
    count(*) FILTER (in_tail) AS tail_loans, sum(if(in_tail, out_prncp, 0)) AS tail_exposure,
    sum(if(in_tail, el, 0)) AS tail_expected_loss,
    tail_exposure / exposure_at_default AS tail_exposure_share,
    tail_expected_loss / nullif(expected_loss, 0) AS tail_loss_share,
    tail_exposure / nullif(sum(tail_exposure) OVER (PARTITION BY scenario_key), 0)
        AS share_of_all_tail_exposure
FROM (SELECT *, grade SIMILAR TO '[EFG]' AS in_tail FROM scored_loans)
GROUP BY scenario_key, addr_state
