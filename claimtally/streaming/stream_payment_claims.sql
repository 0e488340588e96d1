-- Once all payments have arrived, the winners are those of a single run over them.
SELECT * FROM ${winning_claims}
