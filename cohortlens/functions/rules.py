"""Business rules of the report, kept as data so a course can override them."""

from __future__ import annotations

# Answer summaries: the first rule whose module text occurs in the lower-cased module
# name wins; it joins the answers of every question whose lower-cased text contains
# any of the terms.
CONCAT_RULES: list[tuple[tuple[str, ...], tuple[str, ...]]] = [
    (("share a story",),
     ("what kind of story do you want to share this week?", "describe the situation",
      "how does", "what opportunities")),
    (("advance understanding", "deliberate values"),
     ("what questions are you currently", "what stood", "how was")),
    (("career management",),
     ("situation", "new opportunity", "small action")),
]

# Extended-survey eligibility: welcome-survey answers 1, 2 and 3 must each be one of
# these values.
WELCOME_MODULE = "Before You Begin + Welcome Survey"
ELIGIBLE_STUDY_LEVELS = (
    "Completing a Bachelor's degree",
    "Completing an apprenticeship or trades qualification",
    "Completing a College/CEGEP certificate or diploma",
    "Completing a University certificate or diploma",
)
ELIGIBLE_STUDENT_STATUSES = (
    "A Canadian citizen studying at a Canadian post-secondary institution",
    "A Canadian permanent resident studying at a Canadian post-secondary institution",
    "An international student studying at a Canadian post-secondary institution",
)
ELIGIBLE_PLACEMENTS = (
    "I will not have a current experiential or work integrated learning experience this semester",
)
ELIGIBILITY_COLUMN = "Extended Survey Eligibility"
# Courses whose name contains this text get no eligibility column.
NO_ELIGIBILITY_COURSE_TEXT = "Fall 2022"

# Master report column names.
PROGRESS_DISPLAY = [
    ("first_name", "First Name"), ("last_name", "Last Name"), ("email", "Email"),
    ("company", "Company"), ("last_sign_in", "Last Sign In"),
    ("pct_completed", "% Completed"),
]
GROUP_COLUMN = "Group"
ATTENDANCE_COUNT_COLUMN = "Attendance Count"
ATTENDANCE_MARKER_PREFIX = "Attendance - "
ATTENDED = "ATTENDED"
CREDENTIAL_STATUS_COLUMN = "Credential Status"
NOTES_COLUMN = "Notes"
SURVEY_FIXED_HEADERS = ("Submitted At", "Token", "first_name", "last_name")
CONCAT_SUFFIX = "_concat_answers"

# Master columns whose name contains any of these (case-sensitive) are dropped.
DROP_COLUMN_TERMS = ("Token", "last_name", "first_name")

# Final column order: these lead, then each answer summary with its module's first
# thank-you column, then the rating, then the rest.
LEAD_COLUMNS = (
    "First Name", "Last Name", "Email", "Credential Status", "Notes", "Last Sign In",
    "Request a micro-credential_Submitted At", "Group", "Company", "Attendance Count",
    "% Completed",
)
THANK_YOU_TEXT = "_Thank"
RATING_MODULE = "Feedback"
RATING_QUESTION = "Overall how do you rate your experience of participating in the program?"
RATING_COLUMN = f"{RATING_MODULE}_{RATING_QUESTION}"
CREDENTIAL_REQUEST_MODULE = "Request a micro-credential"

# Months as session tab titles name them ("Jan 10", "Sept 14", "June 4").
SESSION_MONTHS = {"January": 1, "February": 2, "March": 3, "April": 4, "May": 5, "June": 6,
                  "July": 7, "August": 8, "September": 9, "October": 10, "November": 11,
                  "December": 12,
                  "Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "Jun": 6, "Jul": 7,
                  "Aug": 8, "Sep": 9, "Sept": 9, "Oct": 10, "Nov": 11, "Dec": 12}
