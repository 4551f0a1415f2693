-- uses: judged_rows
SELECT * EXCLUDE (outcome) FROM judged_rows WHERE outcome = 'accepted'
