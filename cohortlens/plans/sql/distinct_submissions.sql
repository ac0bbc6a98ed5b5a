SELECT workbook, tab_ord, tab, email, submitted_at, token, first_name, last_name, answers, count(*) AS copies FROM survey_answers GROUP BY ALL
